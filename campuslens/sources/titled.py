"""Delimited text with title lines above its header, in files that several tasks can read.

Records stand on one line each: percent signs and line breaks inside a text are
written as ``%25``, ``%0A`` and ``%0D``, and a null as ``%N``. Texts are quoted, so
commas, quotes and white space keep their meaning. Large files are split as plain
text is; only the split that begins a file holds its title lines.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

NULL = "%N"
ESCAPES = {"%": "%25", "\n": "%0A", "\r": "%0D"}
TIMESTAMP = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def written_field(name: str, kind: str) -> Column:
    value = F.col(f"`{name}`")
    if kind == "string":
        for plain, code in ESCAPES.items():
            value = F.replace(value, F.lit(plain), F.lit(code))
        value = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    elif kind == "timestamp":
        value = F.date_format(value, TIMESTAMP)
    return F.coalesce(value.cast("string"), F.lit(NULL))


def write_titled(df: DataFrame, path: str, titles: Sequence[str]) -> None:
    """Write ``df`` as text; every file begins with ``titles`` and a line of column names."""
    head = [*titles, ",".join(df.columns)]

    def with_head(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in chain([pa.array(head)], (batch["value"] for batch in batches)):
            yield pa.RecordBatch.from_arrays([values], ["value"])

    lines = df.select(F.concat_ws(",", *[written_field(*c) for c in df.dtypes]).alias("value"))
    lines.mapInArrow(with_head, "value string").write.text(path)


def read_titled(spark: SparkSession, path: str, schema: StructType, titles: int) -> DataFrame:
    """The records of all files in ``path``, without ``titles`` lines and the column names at the top of each."""
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"),
                                         F.col("_metadata.file_block_start").alias("begin"), F.monotonically_increasing_id().alias("at"))
    # A task reads the lines of a split one after the other, so these numbers have no gaps within one.
    tops = lines.filter("begin = 0").groupBy("file").agg(F.min("at").alias("top"))
    first = lines.filter("begin = 0").join(tops, "file").filter(F.col("at") > F.col("top") + titles).select("value")
    options = {"nullValue": NULL, "emptyValue": "", "escape": '"', "timestampFormat": TIMESTAMP, "mode": "FAILFAST"}
    parsed = (lines.filter("begin > 0").select("value").union(first)
              .select(F.from_csv("value", ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema), options).alias("r")))

    def read_field(name: str) -> Column:
        value = F.col("r").getField(name)
        if schema[name].dataType == StringType():
            for plain, code in reversed(ESCAPES.items()):
                value = F.replace(value, F.lit(code), F.lit(plain))
        return value.alias(name)

    return parsed.select(*map(read_field, schema.fieldNames()))
