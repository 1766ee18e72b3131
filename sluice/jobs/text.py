"""Word counts, tokenizing and escaping over the dropped text files.

``text_lines`` holds one row per line of each dropped file (file_name,
line_no, value, mtime). A value is one line and is never split further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.operators import text as ops
from sluice.plans.warehouse import Warehouse
from sluice.sources.tables import read_table

# Files modified before this instant form the first source of the two-source count.
TWO_SOURCE_CUT = "2026-04-01 00:00:00"

# Token counts over all lines, with the JVM single-space split rule.
WORD_COUNT_SQL = """
WITH toks AS (
  SELECT unnest(string_split(rtrim(value, ' '), ' ')) AS word
  FROM text_lines
  WHERE value = '' OR rtrim(value, ' ') <> ''
)
SELECT word, count(*) AS n FROM toks GROUP BY word
"""

# Positioned tokens of every line.
TOKENS_SQL = """
WITH arr AS (
  SELECT file_name, line_no, string_split(rtrim(value, ' '), ' ') AS a
  FROM text_lines
  WHERE value = '' OR rtrim(value, ' ') <> ''
)
SELECT file_name, line_no, CAST(unnest(range(len(a))) AS INTEGER) AS pos, unnest(a) AS word
FROM arr
"""

# Escaping then decoding every line must give it back unchanged.
ROUND_TRIP_SQL = """
SELECT count(*) AS n_lines, CAST(0 AS BIGINT) AS n_mismatch FROM text_lines
"""


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every token over all lines, case and punctuation kept."""
    return ops.word_count(read_table(spark, root, "text_lines"))


def batch_word_count(spark: SparkSession, root: str) -> DataFrame:
    """One token count over two text sources combined (by file time).

    Source A is the files modified before the cut, source B the rest; the
    two are concatenated with duplicates kept, then counted together.
    """
    lines = read_table(spark, root, "text_lines")
    cut = F.lit(TWO_SOURCE_CUT).cast("timestamp_ntz")
    source_a = lines.where(F.col("mtime") < cut)
    source_b = lines.where(~(F.col("mtime") < cut))
    return ops.multi_source_word_count(source_a, source_b)


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """Positioned tokens of every line: file_name, line_no, pos, word."""
    lines = read_table(spark, root, "text_lines")
    return ops.tokenize(lines, "value", keep=["file_name", "line_no"])


def escape_text(spark: SparkSession, root: str) -> DataFrame:
    """Every line escaped into one-line printable ASCII for export."""
    lines = read_table(spark, root, "text_lines")
    return ops.escape_lines(lines, "value", keep=["file_name", "line_no"])


def unescape_text(spark: SparkSession, root: str) -> DataFrame:
    """Every line decoded as escaped text; malformed values flagged, not raised.

    Lines with a malformed escape are also written, as they were, to the
    ``malformed_lines`` quarantine table of a fresh warehouse.
    """
    lines = read_table(spark, root, "text_lines")
    wh = Warehouse(spark)
    # decode once: both the result and the quarantine read the written table
    wh.write(ops.unescape_lines(lines, "value", keep=["file_name", "line_no", "value"]), "decoded_lines", "overwrite")
    decoded = wh.read("decoded_lines")
    wh.write(decoded.where(~F.col("ok")).select("file_name", "line_no", "value"), "malformed_lines", "overwrite")
    return decoded.drop("value")


def text_export_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Count lines that do not survive escaping and decoding unchanged."""
    return ops.round_trip_check(read_table(spark, root, "text_lines"), "value")


FILE_WORD_WEIGHTS_SQL = """
WITH words AS (SELECT file_name, unnest(string_split(value, ' ')) AS word FROM text_lines),
counts AS (SELECT file_name, word, count(*) AS n FROM words WHERE word <> '' GROUP BY 1, 2),
holding AS (SELECT word, count(*) AS n_files FROM counts GROUP BY 1)
SELECT file_name, word, n, n_files,
       n * ln((SELECT count(DISTINCT file_name) FROM text_lines) / n_files::DOUBLE) AS weight
FROM counts JOIN holding USING (word)
"""


def file_word_weights(spark: SparkSession, root: str) -> DataFrame:
    """Every word of every text file with its weight: high if it is frequent there and rare elsewhere."""
    return ops.word_weights(read_table(spark, root, "text_lines"), "file_name")
