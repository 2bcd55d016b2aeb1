"""Comma-separated files, plain or gzip, read from a folder listing with file bytes.

The listing has the columns of ``spark.read.format("binaryFile")``. Files may
differ in their columns and column order: every value lands in the column its
own file's first line names. Files are unpacked and parsed as streams, in
parallel, and leave the task in small batches.
"""

from __future__ import annotations

import csv
import gzip
import io
import zlib
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowforge.functions.parse import base_name, percent_decode
from flowforge.session import cut_lineage, ship_package

LINES_PER_BATCH = 4096
UNPACKED_PIECE = 1 << 20
LONGEST_FIELD = 2**31 - 1


def _unpacks(content: bytes) -> bool:
    """Whether a gzip file is whole."""
    try:
        with gzip.GzipFile(fileobj=io.BytesIO(content)) as file:
            while file.read(UNPACKED_PIECE):
                pass
    except (OSError, EOFError, zlib.error):
        return False
    return True


def parse_file(content: bytes, packed: bool, columns: Sequence[str]) -> Iterator[list[str | None]]:
    """The values of ``columns`` in each data line; None where the file or the line has no such field."""
    csv.field_size_limit(LONGEST_FIELD)
    source = io.BytesIO(content)
    text = io.TextIOWrapper(gzip.GzipFile(fileobj=source) if packed else source, "utf-8-sig", "replace", newline="")
    lines = csv.reader(text)
    names = [name.strip().replace(".", "_") for name in next(lines, [])]
    places = [names.index(c) if c in names else len(names) for c in columns]
    for line in lines:
        if line:
            yield [line[p] if p < min(len(line), len(names)) else None for p in places]


def _parser(columns: Sequence[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    schema = pa.schema([("path", pa.string()), ("line", pa.int64()), ("problem", pa.string()),
                        *[(c, pa.string()) for c in columns]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[list] = []

        def flush() -> pa.RecordBatch:
            made = [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)]
            rows.clear()
            return pa.RecordBatch.from_arrays(made, schema=schema)

        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                path, content = path.as_py(), content.as_py() or b""
                packed = path.endswith(".gz")
                n, problem = 0, "no lines"
                if packed and not _unpacks(content):
                    problem = "broken gzip"
                else:
                    for n, values in enumerate(parse_file(content, packed, columns), 1):
                        rows.append([path, n, None, *values])
                        if len(rows) >= LINES_PER_BATCH:
                            yield flush()
                if not n:
                    rows.append([path, None, problem, *[None] * len(columns)])
        if rows:
            yield flush()

    return run


def read_lines(files: DataFrame, pattern: str, columns: Sequence[str],
               missing: Sequence[str] = ("", "NA")) -> tuple[DataFrame, DataFrame]:
    """``(lines, problems)`` of the files whose path matches ``pattern``.

    ``lines``: ``path``, ``line`` (from 1, header not counted) and ``columns`` as
    text, with the texts in ``missing`` as NULL. ``problems``: ``path, problem`` per
    file without data lines. Files are parsed once; both read the written result.
    """
    ship_package(files.sparkSession)
    fields = "path string, line bigint, problem string, " + ", ".join(f"`{c}` string" for c in columns)
    parsed = cut_lineage(files.where(F.col("path").rlike(pattern)).select("path", "content")
                         .mapInArrow(_parser(columns), fields))
    lines = parsed.where("problem is null").select(
        "path", "line", *[F.when(~F.col(c).isin(*missing), F.col(c)).alias(c) for c in columns])
    return lines, parsed.where("problem is not null").select("path", "problem")


def file_name(path: str = "path") -> Column:
    """The base name a path stands for, percent-decoded."""
    return percent_decode(base_name(path))
