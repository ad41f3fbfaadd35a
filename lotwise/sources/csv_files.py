"""CSV hand-off files with explicit quoting, and their typed read-back.

Lines are composed with column expressions so the quoting is exact: null is a
bare NA, and text equal to NA or holding a comma, quote or line break is quoted
with inner quotes doubled. Timestamps are UTC ISO-8601 ending in Z; booleans
TRUE or FALSE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TEXT = "NA"
_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# A part file is read by one task, so it holds so many records at most.
FILE_RECORDS = 50_000
# A record runs to the first line break outside quotes.
_RECORD = r'((?:[^"\n]++|"[^"]*+")*+)\n'
# Quotes inside a field are doubled, so these ones can only enclose a whole field.
_QUOTED_NULL_TEXT = r'(?<![^,])"NA"(?![^,])'
# Stands for the text NA while records are parsed; U+FFFF is reserved for such use and never a character.
_MARK = "\uffffNA"
_PARSING = {"mode": "FAILFAST", "escape": '"', "multiLine": "true", "lineSep": "\n"}


def _field(name: str, dtype: T.DataType):
    c = F.col(name)
    if isinstance(dtype, T.StringType):
        quoted = F.concat(F.lit('"'), F.regexp_replace(c, '"', '""'), F.lit('"'))
        text = F.when((c == NULL_TEXT) | c.rlike('[,"\r\n]'), quoted).otherwise(c)
    elif isinstance(dtype, T.BooleanType):
        text = F.when(c, "TRUE").otherwise("FALSE")
    elif isinstance(dtype, T.TimestampType):
        text = F.concat(F.date_format(c, _TS_FORMAT), F.lit("Z"))
    else:
        text = c.cast("string")
    return F.coalesce(F.when(c.isNotNull(), text), F.lit(NULL_TEXT))


def write_csv(df: DataFrame, path: str) -> None:
    """Write the rows as CSV to the new folder ``path``; every part file starts with the header line."""
    spark = df.sparkSession
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        line = F.concat_ws(",", *[_field(f.name, f.dataType) for f in df.schema.fields])
        # The low 33 bits of the id count the rows of a partition.
        first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) % FILE_RECORDS == 0
        header = F.lit(",".join(df.columns) + "\n")
        lines = df.select(F.when(first, F.concat(header, line)).otherwise(line).alias("value"))
        lines.write.option("maxRecordsPerFile", FILE_RECORDS).text(path)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def read_csv(spark, path: str, schema: T.StructType) -> DataFrame:
    """Read files written by ``write_csv`` back with the given types; only a bare NA is null.

    Spark's CSV parser does not tell a quoted NA from a bare one, so a quoted one is marked before
    the records are parsed. A record with another number of fields raises an error.
    """
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    files = spark.read.text(path, wholetext=True, pathGlobFilter="part-*")
    records = files.select(F.posexplode(F.regexp_extract_all("value", F.lit(_RECORD), F.lit(1)))).where("pos > 0")
    marked = F.regexp_replace("col", _QUOTED_NULL_TEXT, f'"{_MARK}"')
    fields = records.select(F.from_csv(marked, texts.simpleString(), _PARSING).alias("r")).select("r.*")
    cols = []
    for f in schema.fields:
        c = F.coalesce(F.col(f.name), F.lit(""))  # the parser gives a null for an empty field
        c = F.when(c == _MARK, NULL_TEXT).when(c != NULL_TEXT, c)
        if isinstance(f.dataType, T.TimestampType):
            c = F.to_timestamp(c, _TS_FORMAT + "XXX")
        elif isinstance(f.dataType, T.BooleanType):
            c = F.when(c == "TRUE", True).when(c == "FALSE", False)
        elif not isinstance(f.dataType, T.StringType):
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return fields.select(*cols)


def _digest(df: DataFrame) -> DataFrame:
    """A SHA-256 digest of each whole row, nulls and microseconds included."""
    cols = [(F.unix_micros(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)).alias(f.name)
            for f in df.schema.fields]
    return df.select(F.unhex(F.sha2(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}), 256)).alias("digest"))


def verify_round_trip(written: DataFrame, read_back: DataFrame) -> None:
    """Raise when the read-back rows differ from the written ones (both directions, as bags).

    Rows are compared by their digests, so that no whole row is shuffled.
    """
    both = _digest(written).withColumn("n", F.lit(1)).union(_digest(read_back).withColumn("n", F.lit(-1)))
    if both.groupBy("digest").agg(F.sum("n").alias("n")).where("n <> 0").limit(1).count():
        raise ValueError("CSV round trip changed the rows")


def export_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to ``path`` and return them as read back; raises if the two differ."""
    write_csv(rows, path)
    back = read_csv(rows.sparkSession, path, rows.schema)
    verify_round_trip(rows, back)
    return back
