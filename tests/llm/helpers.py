"""Small document tables the tests build themselves."""

from pyspark.sql import DataFrame, SparkSession

WHITE = " \t\n\x0b\x0c\r"


def documents(spark: SparkSession, rows, extra: bool = False) -> DataFrame:
    """A table of (doc_id, text); with ``extra``, also columns named like the operators' own."""
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    full = [(i, t, "en", "src", None if t is None else len(t)) for i, t in rows]
    if extra:
        names = ["id", "row", "pos", "line", "lines", "words", "fp", "k", "block", "n_lines", "n_words", "kept", "score"]
        schema += "".join(f", {n} string" for n in names)
        full = [r + ("x",) * len(names) for r in full]
    return spark.createDataFrame(full, schema)
