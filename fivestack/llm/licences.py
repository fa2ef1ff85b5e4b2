"""Detect licence names and licence text in documents, in a single pass without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fivestack.llm.frames import sanitized_text, with_kernel_columns
from fivestack.llm.kernels.licence_matching import LicenceIndex
from fivestack.llm.licence_texts import PHRASES, TEMPLATES

MIN_COVERAGE = 0.7

_COLUMNS = """
    n_words BIGINT,
    findings ARRAY<STRUCT<first_word: BIGINT, end_word: BIGINT, label: STRING, is_phrase: BOOLEAN,
                          covered_words: BIGINT, coverage: DOUBLE>>"""


def scan_licences(
    docs: DataFrame,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Scan each full ``text`` and add ``n_words`` and ``findings``, sorted by start position.

    Words are sequences of digits, letters and non-ASCII characters, indexed from 0, with ASCII
    letters lowercased. Findings include every phrase match and every span that covers at least
    ``min_coverage`` of a template's words, unless a better match overlaps half of that span. Ties
    are broken by earliest span, then smallest label.

    Null or empty texts have no words and no findings. Rows are scanned independently, so duplicate
    rows are preserved with identical results. Empty input returns an empty DataFrame. Existing
    output columns are overwritten.
    """
    index = LicenceIndex(phrases, templates)
    return with_kernel_columns(
        docs, lambda texts: index.scan(texts, min_coverage), sanitized_text(), _COLUMNS
    )


def join_labels(findings: Column) -> Column:
    """Return the distinct labels in ``findings`` as a sorted, comma-separated string."""
    return F.array_join(F.sort_array(F.array_distinct(findings["label"])), ",")
