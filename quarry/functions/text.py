"""Column expressions over document lines and free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markers of a document line: <doc id="ID" url="URL" title="TITLE">TEXT</doc>
ID_MARK = 'id="'
URL_MARK = '" url='
TEXT_MARK = '">'
# Characters cut from the end of every document line (the closing tag).
TAIL_LENGTH = 6


def missing_marker(line: Column) -> Column:
    """'id', 'url' or 'text' for the first document marker ``line`` lacks, else null."""
    return (
        F.when(~line.contains(ID_MARK), F.lit("id"))
        .when(~line.contains(URL_MARK), F.lit("url"))
        .when(~line.contains(TEXT_MARK), F.lit("text"))
    )


def doc_id_of(line: Column) -> Column:
    """Text between the first ``id="`` and the first ``" url=`` after it."""
    start = F.instr(line, ID_MARK) + len(ID_MARK)
    rest = F.substr(line, start, F.length(line))
    end = F.instr(rest, URL_MARK)
    return F.when(end > 0, F.substr(rest, F.lit(1), end - 1)).otherwise(F.lit(""))


def doc_text_of(line: Column) -> Column:
    """Everything after the first ``">``, less the line's last six characters."""
    mark = F.instr(line, TEXT_MARK)
    start = mark + len(TEXT_MARK)
    length = F.length(line) - TAIL_LENGTH - start + 1
    return F.substr(line, start, F.greatest(length, F.lit(0)))


def letter_words(text: Column) -> Column:
    """Maximal runs of ASCII letters, lower-cased, in order (empty for null or no letters)."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit("[a-zA-Z]+"), 0)
    return F.transform(runs, lambda w: F.lower(w))
