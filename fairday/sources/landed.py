"""Files as landed in the store, each a row of (path, content, modified_at).

Landed CSV files do not share a header: columns may be missing, shuffled or foreign.
Each file is therefore read by its own first line.  The header is split once per file,
the position of every wanted column is looked up once per file, and only then are the
data lines exploded and picked by position.  Everything is row-local; files are never
grouped or funnelled through the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from ..functions.timestamps import parse_bool_text, parse_double_text, parse_int_text, parse_iso_timestamp
from ..functions.values import null_if_nan

LINE_BREAK = r"\r?\n"


# A CSV record ends at a line break outside double quotes.
CSV_RECORD = r'(?:[^"\r\n]++|"[^"]*+"|"|\r(?!\n))++'


def csv_records(content: Column) -> Column:
    """The non-empty records of a CSV text, quoted line breaks included."""
    return F.regexp_extract_all(content, F.lit(CSV_RECORD), F.lit(0))


def select_files(landed: DataFrame, folder: str, suffixes=(".csv",)) -> DataFrame:
    """Landed files under a ``/<folder>/`` path segment with one of the suffixes."""
    cond = F.col("path").contains(f"/{folder}/")
    ends = None
    for s in suffixes:
        e = F.col("path").endswith(s)
        ends = e if ends is None else ends | e
    return landed.where(cond & ends)


# A field ends at a comma outside double quotes.  Possessive parts never go back, so the number of
# quotes in a field costs neither stack nor repeated scans.
CSV_FIELD = r',((?:[^",]++|"[^"]*+"|")*+)'


def csv_fields(line: Column) -> Column:
    """Fields of one CSV line: quotes removed, doubled quotes unescaped, empty fields NULL."""
    tokens = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), F.lit(1))

    def unquote(t: Column) -> Column:
        quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
        inner = F.replace(F.substring(t, F.lit(2), F.length(t) - 2), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(quoted, inner).otherwise(t), F.lit(""))

    return F.transform(tokens, unquote)


def header_names(lines: Column) -> Column:
    header = F.regexp_replace(F.coalesce(F.get(lines, F.lit(0)), F.lit("")), "^\\ufeff", "")
    return F.transform(csv_fields(header), lambda x: F.trim(x))


def _typed(value: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DoubleType):
        return parse_double_text(value)
    if isinstance(dtype, T.IntegerType):
        return parse_int_text(value)
    if isinstance(dtype, T.BooleanType):
        return parse_bool_text(value)
    if isinstance(dtype, T.TimestampNTZType):
        return parse_iso_timestamp(value)
    return value


def csv_rows(files: DataFrame, fields: list[tuple[str, T.DataType]], keep_text: tuple[str, ...] = (),
             carry: tuple[str, ...] = ()) -> DataFrame:
    """Data rows of CSV files, each file parsed by its own header.

    Returns ``path``, ``_has_keys`` (header names both city and timestamp), ``_has_city``,
    the ``carry`` columns of the file row, every field
    in ``fields`` typed (NULL when the file lacks it) and ``<name>_text`` for names in
    ``keep_text``.  Blank lines are skipped; unknown columns are ignored.
    """
    per_file = files.select("path", *carry, csv_records(F.col("content")).alias("_lines"))
    per_file = per_file.withColumn("_names", header_names(F.col("_lines")))
    per_file = per_file.withColumns({f"_i_{n}": F.array_position("_names", n).cast("int") for n, _ in fields})
    has_city = F.array_contains("_names", "city")
    per_file = per_file.withColumns({
        "_has_city": has_city, "_has_keys": has_city & F.array_contains("_names", "timestamp")})
    body = per_file.select("path", *carry, "_has_keys", "_has_city", *[f"_i_{n}" for n, _ in fields],
                           F.explode(F.expr("slice(_lines, 2, size(_lines))")).alias("_line"))
    body = body.where(F.length(F.trim("_line")) > 0).withColumn("_v", csv_fields(F.col("_line")))

    def pick(n: str) -> Column:
        i = F.col(f"_i_{n}")
        return F.when(i > 0, F.try_element_at("_v", F.greatest(i, F.lit(1))))

    cols = {n: _typed(pick(n), t) for n, t in fields}
    cols.update({f"{n}_text": pick(n) for n in keep_text})
    return body.select("path", *carry, "_has_keys", "_has_city", *[c.alias(n) for n, c in cols.items()])


def csv_file_summary(files: DataFrame) -> DataFrame:
    """Per file: data line count and whether the header names city and timestamp."""
    f = files.select("path", csv_records(F.col("content")).alias("_lines"))
    f = f.withColumn("_names", header_names(F.col("_lines")))
    data = F.filter(F.expr("slice(_lines, 2, size(_lines))"), lambda l: F.length(F.trim(l)) > 0)
    return f.select("path", F.size(data).alias("data_lines"),
                    F.array_contains("_names", "city").alias("has_city"),
                    F.array_contains("_names", "timestamp").alias("has_timestamp"))


# Archive export: the data header starts with these fields; unit suffixes are dropped.
ARCHIVE_HEADER_START = "location_id,time"
LOCATION_HEADER_START = "location_id,latitude,longitude"
ARCHIVE_FIELDS: list[tuple[str, T.DataType]] = [
    ("location_id", T.IntegerType()), ("time", T.DateType()), ("weather_code", T.IntegerType()),
    ("temperature_2m_mean", T.DoubleType()), ("temperature_2m_max", T.DoubleType()),
    ("temperature_2m_min", T.DoubleType()), ("apparent_temperature_mean", T.DoubleType()),
    ("sunrise", T.TimestampNTZType()), ("sunset", T.TimestampNTZType()), ("sunshine_duration", T.DoubleType()),
    ("rain_sum", T.DoubleType()), ("wind_speed_10m_max", T.DoubleType()), ("wind_gusts_10m_max", T.DoubleType()),
    ("wind_direction_10m_dominant", T.DoubleType()),
]


def _archive_lines(files: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    lines = F.split(F.col("content"), LINE_BREAK)
    flags = F.transform(lines, lambda l: F.startswith(l, F.lit(ARCHIVE_HEADER_START)))
    return files.select("path", *carry, lines.alias("_lines"),
                        F.array_position(flags, F.lit(True)).cast("int").alias("_h"))


def archive_rows(files: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Daily rows of archive export files, whatever the length of the location preamble.

    The ``carry`` columns of the file row come after the path.
    """
    f = _archive_lines(files, carry).where(F.col("_h") > 0)
    header = F.element_at("_lines", F.col("_h"))
    names = F.transform(F.split(header, ","), lambda x: F.trim(F.regexp_replace(x, r"\s*\([^)]*\)\s*$", "")))
    f = f.select("path", *carry, "_lines", "_h", names.alias("_names"))
    f = f.withColumns({f"_i_{n}": F.array_position("_names", n).cast("int") for n, _ in ARCHIVE_FIELDS})
    f = f.withColumn("_width", F.size("_names"))
    body = f.select("path", *carry, "_width", *[f"_i_{n}" for n, _ in ARCHIVE_FIELDS],
                    F.explode(F.expr("slice(_lines, _h + 1, size(_lines))")).alias("_line"))
    body = body.withColumn("_v", F.split("_line", ",")).where(F.size("_v") == F.col("_width"))

    def pick(n: str, t: T.DataType) -> Column:
        raw = F.when(F.col(f"_i_{n}") > 0, F.try_element_at("_v", F.greatest(F.col(f"_i_{n}"), F.lit(1))))
        raw = F.nullif(F.trim(raw), F.lit(""))
        if isinstance(t, T.DateType):
            return raw.try_cast("date")
        if isinstance(t, T.IntegerType):
            return raw.try_cast("int")
        if isinstance(t, T.TimestampNTZType):
            return parse_iso_timestamp(raw)
        return raw.try_cast("double")

    return body.select("path", *carry, *[pick(n, t).alias(n) for n, t in ARCHIVE_FIELDS])


def archive_locations(files: DataFrame) -> DataFrame:
    """``path, location_id, lat, lon`` from the location block of archive export files.

    The block runs from its own header to a blank line or the data header.  Of several lines for
    one id the first counts; coordinates that are not numbers are null.
    """
    lines = F.split(F.col("content"), LINE_BREAK)
    f = files.select("path", lines.alias("_lines"))
    f = f.withColumn("_from", F.array_position(
        F.transform("_lines", lambda l: F.startswith(l, F.lit(LOCATION_HEADER_START))), True).cast("int"))
    f = f.where(F.col("_from") > 0).select("path", F.expr("slice(_lines, _from + 1, size(_lines))").alias("_lines"))
    ends = F.transform("_lines", lambda l: (F.trim(l) == "") | F.startswith(l, F.lit(ARCHIVE_HEADER_START)))
    f = f.withColumn("_end", F.array_position(ends, True).cast("int"))
    block = F.expr("if(_end > 0, slice(_lines, 1, _end - 1), _lines)")
    rows = f.select("path", F.posexplode(block).alias("_at", "_line")).withColumn("_v", F.split("_line", ","))
    lat, lon = (null_if_nan(F.trim(F.get("_v", F.lit(i))).try_cast("double")) for i in (1, 2))
    rows = rows.select("path", F.trim(F.get("_v", F.lit(0))).try_cast("int").alias("location_id"),
                       F.struct("_at", lat.alias("lat"), lon.alias("lon")).alias("_point"))
    first = rows.where(F.col("location_id").isNotNull()).groupBy("path", "location_id").agg(F.min("_point").alias("_p"))
    return first.select("path", "location_id", "_p.lat", "_p.lon")


def archive_line_audit(files: DataFrame) -> DataFrame:
    """Per archive file: preamble lines skipped and malformed lines after the header."""
    f = _archive_lines(files)
    after = F.filter(F.expr("slice(_lines, greatest(_h, 1) + 1, size(_lines))"),
                     lambda l: F.length(F.trim(l)) > 0)
    width = F.size(F.split(F.element_at("_lines", F.greatest(F.col("_h"), F.lit(1))), ","))
    return f.select(
        "path", (F.col("_h") > 0).alias("has_header"),
        F.when(F.col("_h") > 0, F.col("_h") - 1).otherwise(F.size("_lines")).alias("preamble_lines"),
        F.when(F.col("_h") > 0, F.size(F.filter(after, lambda l: F.size(F.split(l, ",")) != width)))
        .otherwise(F.lit(0)).alias("malformed_lines"))


LOCATION_STRUCT = "struct<name: string, lat: double, lon: double>"


def location_rows(files: DataFrame) -> DataFrame:
    """Objects of JSON-array or JSON-Lines config files: path, name, lat, lon."""
    text = F.ltrim(F.col("content"))
    as_array = F.from_json(F.col("content"), f"array<{LOCATION_STRUCT}>")
    as_lines = F.transform(F.filter(F.split(F.col("content"), LINE_BREAK), lambda l: F.length(F.trim(l)) > 0),
                           lambda l: F.from_json(l, LOCATION_STRUCT))
    objects = F.when(F.startswith(text, F.lit("[")), as_array).otherwise(as_lines)
    return files.select("path", F.explode(objects).alias("o")).where(F.col("o").isNotNull()).select(
        "path", F.col("o.name").alias("name"), F.col("o.lat").alias("lat"), F.col("o.lon").alias("lon"))


def files_from_folder(spark, root: str, pattern: str = "*") -> DataFrame:
    """Files under ``root`` (recursively) as (path, content, modified_at) rows, like the landed table.

    Each file is read whole, so every reader above works the same on a folder tree.  A
    missing folder gives no rows.
    """
    from pyspark.errors import AnalysisException
    try:
        df = spark.read.text(root, wholetext=True, recursiveFileLookup=True, pathGlobFilter=pattern)
    except AnalysisException:
        return spark.createDataFrame([], "path string, content string, modified_at timestamp_ntz")
    # File paths come URL-encoded (a space is %20); '+' is literal in them, so protect it first.
    path = F.try_url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return df.select(path.alias("path"), F.col("value").alias("content"),
                     F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"))


def read_csv_files(spark, paths: list[str] | str, fields: list[tuple[str, T.DataType]],
                   line_breaks: bool = False) -> DataFrame:
    """Large CSV files sharing one known header, read with Spark's splittable CSV reader.

    Use this instead of the whole-file readers when single files are too large to hold as
    one row.  Columns are matched by header name and typed like the landed-file readers;
    a wanted column missing from the header is NULL.  With ``line_breaks``, quoted text may hold
    line breaks, and each file is then read by one task.
    """
    raw = spark.read.options(header=True, multiLine=line_breaks, escape='"').csv(paths)
    present = set(raw.columns)
    return raw.select(*[(_typed(F.nullif(F.col(f"`{n}`"), F.lit("")), t) if n in present
                         else F.lit(None).cast(t)).alias(n) for n, t in fields])
