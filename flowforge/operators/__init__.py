"""DataFrame -> DataFrame operators: sessions, flows, cleaning, scaling, splits, hosts, analytics, models."""
