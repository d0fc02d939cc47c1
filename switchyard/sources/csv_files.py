"""Headed CSV files with each record's place in its file.

Exports carry no row numbers, so only a line's place tells which of two lines
came first. Spark reads a large file in blocks, many at a time; a block knows
where it begins, so places are in order however a file is cut.

Values may hold line breaks. A line is inside a quoted value if an odd number
of quotes stands before it. Quotes are counted block by block first, so every
block knows how it begins; a record that runs from one block into the next is
put together from its pieces.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PLACE = "__place"
FILE_BITS = 44  # a place is the file's number and a position in it of so many bits
WHOLE, OPENING, REST = 0, 1, 2
_PIECE = pa.schema([("place", pa.int64()), ("record", pa.string()), ("part", pa.int32())])


def _columns(header: str) -> list[str]:
    return next(csv.reader([header.removeprefix("\ufeff").rstrip("\r")]))


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of every file, in order inside each block."""
    place = [F.col(f"_metadata.{name}").alias(name) for name in ("file_name", "file_block_start")]
    return spark.read.text(path, lineSep="\n").select("value", *place)


class _Pieces:
    """Puts the lines of one block after another together to records."""

    def __init__(self, files: dict[str, int], inside: set[tuple[str, int]], columns: list[str]):
        self.files, self.inside, self.columns = files, inside, columns
        self.block, self.count, self.base, self.odd = None, 0, 0, 0
        self.open: list[str] = []
        self.place, self.part = 0, WHOLE

    def begin(self, name: str, start: int) -> Iterator[pa.RecordBatch]:
        yield from self.end()
        self.block, self.count = (name, start), 0
        self.base = (self.files[unquote(name)] << FILE_BITS) + start
        self.odd = int((name, start) in self.inside)
        self.place, self.part = self.base, REST

    def end(self) -> Iterator[pa.RecordBatch]:
        """The piece of a record that goes on in the next block."""
        if self.open:
            yield self._batch([self.place], ["\n".join(self.open)], OPENING if self.part == WHOLE else REST)
            self.open = []

    @staticmethod
    def _batch(places, records, part: int) -> pa.RecordBatch:
        records = pa.array(records, pa.string()) if isinstance(records, list) else records.cast(pa.string())
        return pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), records, pa.array(np.full(len(records), part, np.int32))], schema=_PIECE)

    def add(self, lines: pa.Array) -> Iterator[pa.RecordBatch]:
        if not self.count and not self.block[1]:
            if _columns(lines[0].as_py()) != self.columns:
                raise ValueError(f"{unquote(self.block[0])} has other columns than the files beside it: {lines[0]}")
            self.count, lines = 1, lines[1:]
        quotes = pc.count_substring(lines, '"').to_numpy(zero_copy_only=False).astype(np.int64)
        after = (self.odd + np.cumsum(quotes)) % 2
        before = np.append(self.odd, after)[: len(lines)]
        places = self.base + self.count + np.arange(len(lines))
        plain = (before == 0) & (after == 0)
        yield self._batch(places[plain], lines.filter(pa.array(plain)), WHOLE)
        for i in np.flatnonzero(~plain).tolist():
            if not before[i]:
                self.place, self.part = int(places[i]), WHOLE
            self.open.append(lines[i].as_py())
            if not after[i]:
                yield self._batch([self.place], ["\n".join(self.open)], self.part)
                self.open = []
        self.count += len(lines)
        self.odd = int(after[-1]) if len(after) else self.odd


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """The records of a headed CSV file, or of all files in a folder, as text.

    Columns are named by the header; all files need the same one. ``__place``
    rises from line to line, and from file to file in order of their names.
    Quotes inside quoted values are doubled. Line breaks, quotes, commas and
    spaces in values stay as they are; an empty field is null.
    """
    lines = _lines(spark, path)
    header = lines.first()
    if header is None:
        raise ValueError(f"{path} has no header")
    columns = _columns(header.value)
    files = {name: i for i, name in enumerate(sorted(unquote(f.rsplit("/", 1)[1]) for f in lines.inputFiles()))}

    # One row for each block of a file, and to the driver only blocks that begin inside a value.
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    earlier = Window.partitionBy("file_name").orderBy("file_block_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file_name", "file_block_start").agg(F.sum(quotes).alias("quotes"))
    cut = blocks.withColumn("before", F.sum("quotes").over(earlier)).where(F.col("before") % 2 == 1)
    inside = {(r.file_name, r.file_block_start) for r in cut.collect()}

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _Pieces(files, inside, columns)
        for batch in batches:
            names, starts = batch["file_name"], batch["file_block_start"].to_numpy()
            first = 0
            while first < len(batch):
                # Lines of one block stand together; a task may read several blocks.
                block = names[first].as_py(), int(starts[first])
                same = pc.equal(names, names[first]).to_numpy(zero_copy_only=False) & (starts == starts[first])
                other = np.flatnonzero(~same[first:])
                last = first + int(other[0]) if len(other) else len(batch)
                if block != pieces.block:
                    yield from pieces.begin(*block)
                yield from pieces.add(batch["value"][first:last])
                first = last
        yield from pieces.end()

    found = lines.mapInArrow(assemble, "place long, record string, part int")
    records = found.where(F.col("part") == WHOLE)
    if inside:
        order = Window.partitionBy(F.shiftright("place", FILE_BITS)).orderBy("place")
        pieces = found.where(F.col("part") != WHOLE).withColumn("owner", F.sum((F.col("part") == OPENING).cast("long")).over(order))
        listed = F.array_sort(F.collect_list(F.struct("place", "record")))
        joined = pieces.groupBy(F.shiftright("place", FILE_BITS), "owner").agg(F.min("place").alias("place"), listed.alias("pieces"))
        records = records.select("place", "record").union(joined.select("place", F.array_join("pieces.record", "\n")))
    schema = ", ".join(f"`{c.replace('`', '``')}` string" for c in columns)
    options = {"escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "maxCharsPerColumn": "-1"}
    record = F.regexp_replace("record", r"\r\z", "")
    parsed = records.where(record != "").select("place", F.from_csv(record, schema, options).alias("row"))
    return parsed.select(*[F.nullif(F.col("row")[c], F.lit("")).alias(c) for c in columns], F.col("place").alias(PLACE))
