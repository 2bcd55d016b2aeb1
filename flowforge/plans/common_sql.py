"""SQL building blocks for the statements that state the jobs' results (DuckDB dialect)."""

# Typed packets from the packet field export, as the packet typing step defines them.
TYPED_PACKETS_CTE = r"""
typed AS (
  SELECT source_file, CAST(pkt_seq AS BIGINT) AS pkt_seq,
    CASE WHEN regexp_full_match(frame_time_epoch, '[0-9]+(\.[0-9]*)?') THEN
      CAST(regexp_extract(frame_time_epoch, '^([0-9]+)', 1) AS BIGINT) * 1000000
      + CAST(rpad(substr(regexp_extract(frame_time_epoch, '\.([0-9]*)$', 1), 1, 6), 6, '0') AS BIGINT)
    END AS ts_us,
    CASE WHEN ip_src NOT IN ('', 'NA') THEN ip_src END AS ip_src,
    CASE WHEN ip_dst NOT IN ('', 'NA') THEN ip_dst END AS ip_dst,
    coalesce(CASE WHEN regexp_full_match(tcp_srcport, '[+-]?[0-9]+') THEN TRY_CAST(tcp_srcport AS INTEGER) END,
             CASE WHEN regexp_full_match(udp_srcport, '[+-]?[0-9]+') THEN TRY_CAST(udp_srcport AS INTEGER) END) AS src_port,
    coalesce(CASE WHEN regexp_full_match(tcp_dstport, '[+-]?[0-9]+') THEN TRY_CAST(tcp_dstport AS INTEGER) END,
             CASE WHEN regexp_full_match(udp_dstport, '[+-]?[0-9]+') THEN TRY_CAST(udp_dstport AS INTEGER) END) AS dst_port,
    CASE WHEN regexp_full_match(ip_proto, '[+-]?[0-9]+') THEN TRY_CAST(ip_proto AS INTEGER) END AS ip_proto,
    CASE WHEN regexp_full_match(frame_len, '[+-]?[0-9]+') THEN TRY_CAST(frame_len AS INTEGER) END AS frame_len,
    CASE WHEN regexp_full_match(ip_ttl, '[+-]?[0-9]+') THEN TRY_CAST(ip_ttl AS INTEGER) END AS ip_ttl,
    CASE WHEN regexp_full_match(tcp_flags, '(0[xX])?[0-9a-fA-F]+')
              AND length(regexp_replace(tcp_flags, '^0[xX]', '')) <= 8
         THEN TRY_CAST(TRY_CAST('0x' || regexp_replace(tcp_flags, '^0[xX]', '') AS BIGINT) AS INTEGER) END AS tcp_flags,
    CASE WHEN regexp_full_match(tcp_window_size_value, '[+-]?[0-9]+') THEN TRY_CAST(tcp_window_size_value AS INTEGER) END AS tcp_window_size_value,
    CASE WHEN regexp_full_match(tcp_analysis_ack_rtt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(tcp_analysis_ack_rtt AS DOUBLE) END AS tcp_analysis_ack_rtt,
    CASE WHEN regexp_full_match(icmp_type, '[+-]?[0-9]+') THEN TRY_CAST(icmp_type AS INTEGER) END AS icmp_type,
    CASE WHEN dns_qry_name NOT IN ('', 'NA') THEN dns_qry_name END AS dns_qry_name,
    CASE WHEN http_request_method NOT IN ('', 'NA') THEN http_request_method END AS http_request_method,
    CASE WHEN regexp_full_match(mqtt_msgtype, '[+-]?[0-9]+') THEN TRY_CAST(mqtt_msgtype AS INTEGER) END AS mqtt_msgtype
  FROM packet_fields
)"""

# Flow key and 120 s sessions over the typed packets.
SESSIONS_CTE = TYPED_PACKETS_CTE + r""",
keyed AS (
  SELECT *, concat_ws('_',
      CASE WHEN ip_src IS NULL OR ip_dst IS NULL THEN 'NA' ELSE least(ip_src, ip_dst) END,
      CASE WHEN ip_src IS NULL OR ip_dst IS NULL THEN 'NA' ELSE greatest(ip_src, ip_dst) END,
      CASE WHEN src_port IS NULL OR dst_port IS NULL THEN 'NA' ELSE CAST(least(src_port, dst_port) AS VARCHAR) END,
      CASE WHEN src_port IS NULL OR dst_port IS NULL THEN 'NA' ELSE CAST(greatest(src_port, dst_port) AS VARCHAR) END,
      coalesce(CAST(ip_proto AS VARCHAR), 'NA')) AS flow_id
  FROM typed
),
gapped AS (
  SELECT *, ts_us - lag(ts_us) OVER (PARTITION BY flow_id ORDER BY ts_us ASC NULLS FIRST, source_file, pkt_seq) AS delta_us
  FROM keyed
),
sessions AS (
  SELECT *, delta_us / 1e6 AS delta_t, (delta_us IS NULL OR delta_us > 120000000) AS is_start,
    CAST(sum(CASE WHEN delta_us IS NULL OR delta_us > 120000000 THEN 1 ELSE 0 END)
         OVER (PARTITION BY flow_id ORDER BY ts_us ASC NULLS FIRST, source_file, pkt_seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS session_no
  FROM gapped
),
sess AS (SELECT *, flow_id || '_' || CAST(session_no AS VARCHAR) AS session_id FROM sessions)"""

# Per-session base statistics (first packet identity, times, volume, rates).
FLOW_BASE_CTE = SESSIONS_CTE + r""",
flow_base AS (
  SELECT session_id,
    max(ip_src) FILTER (WHERE is_start) AS src_ip, max(ip_dst) FILTER (WHERE is_start) AS dst_ip,
    max(src_port) FILTER (WHERE is_start) AS src_port, max(dst_port) FILTER (WHERE is_start) AS dst_port,
    max(ip_proto) FILTER (WHERE is_start) AS proto, max(source_file) FILTER (WHERE is_start) AS source_file,
    min(ts_us) / 1e6 AS flow_start, max(ts_us) / 1e6 AS flow_end, (max(ts_us) - min(ts_us)) / 1e6 AS duration,
    CAST(count(*) AS BIGINT) AS pkt_count, CAST(coalesce(sum(frame_len), 0) AS BIGINT) AS byte_count
  FROM sess GROUP BY session_id
),
flow_rates AS (
  SELECT *, CASE WHEN duration IS NOT NULL THEN pkt_count / greatest(duration, 1e-9) END AS pkt_rate,
    CASE WHEN duration IS NOT NULL THEN byte_count / greatest(duration, 1e-9) END AS byte_rate
  FROM flow_base
)"""

LABEL_CASE = r"""CASE
    WHEN lower({c}) LIKE '%ddos%' THEN 'DDoS'
    WHEN lower({c}) LIKE '%dos%' THEN 'DoS'
    WHEN lower({c}) LIKE '%recon%' OR lower({c}) LIKE '%scan%' THEN 'Reconnaissance'
    WHEN lower({c}) LIKE '%theft%' OR lower({c}) LIKE '%keylog%' OR lower({c}) LIKE '%exfil%' THEN 'Theft'
    WHEN lower({c}) LIKE '%normal%' OR lower({c}) LIKE '%benign%' THEN 'Normal'
    ELSE 'Unknown' END"""
