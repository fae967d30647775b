"""CSV exports of differing layouts, held as whole texts, parsed into records."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.schemas import RAW_SCHEMA

_NUMBER = r"^ *[+-]?[0-9]+([.][0-9]+)? *\z"
_RECORD = "source_file string, record_no long, good boolean, fields map<string,string>"
#: A field may be as long as its file.
_LONGEST_FIELD = 2**31 - 1


def _records(text: str) -> Iterator[list[str] | None]:
    """The non-empty records of one file; None for one that cannot be read."""
    rows = csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline="\n"))
    while True:
        try:
            row = next(rows)
        except StopIteration:
            return
        except csv.Error:
            row = None
        if row != []:
            yield row


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(_LONGEST_FIELD)
    types = [pa.string(), pa.int64(), pa.bool_(), pa.map_(pa.string(), pa.string())]
    names = ["source_file", "record_no", "good", "fields"]
    pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
    for b in batches:
        for path, text in zip(b.column("path").to_pylist(), b.column("text").to_pylist()):
            records, out = _records(text or ""), []
            header = next(records, None) or []
            wanted = {name: i for i, name in reversed(list(enumerate(header))) if name in RAW_SCHEMA.names}
            for number, row in enumerate(records, 1):
                good = row is not None and len(row) == len(header)
                out.append((path, number, good, [(name, row[i] or None) for name, i in wanted.items()] if good else []))
                if len(out) == 10_000:
                    yield pack(out)
                    out = []
            if out:
                yield pack(out)


def parse_exports(files: DataFrame) -> DataFrame:
    """(source_file, record_no, good, fields) for every record of ``files`` (path, text).

    The first record of a file names its columns, in any order; unknown ones are left
    out. A record with another number of fields than its header, or with broken quoting,
    is not good and has no fields. Null and empty files have no records.
    """
    return files.select("path", "text").mapInArrow(_parse, _RECORD)


def export_lines(records: DataFrame, at=None) -> DataFrame:
    """The good records with the export's columns and types; bad numbers become null."""
    loaded = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")

    def column(field):
        text = F.col("fields")[field.name]
        if field.dataType.typeName() == "string":
            return F.trim(text).alias(field.name)
        return F.when(text.rlike(_NUMBER), F.trim(text).cast("double")).alias(field.name)

    return records.where("good").select("source_file", "record_no", *map(column, RAW_SCHEMA.fields), loaded.alias("ingested_at"))
