"""Language identification by cross-parsing against one suffix automaton per language."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fivestack.llm.frames import sanitized_text, with_kernel_columns
from fivestack.llm.kernels import cross_parsing
from fivestack.llm.kernels.cross_parsing import LanguageModel
from fivestack.sources.scratch import materialized

MIN_SCORE = 0.5

_MAX_TOTAL_REFERENCE_BYTES = 2**22


def has_letter() -> Column:
    """Return whether ``text`` contains a Unicode letter."""
    return F.col("text").rlike(r"\p{L}")


def _sample_by_language(
    examples: DataFrame, rows_per_language: int, max_rows: int
) -> DataFrame:
    """Return the ``(lang, lot)`` keys of a stratified sample, taken round-robin across languages.

    Each language's texts are hashed into buckets, keeping the minimum hash (``lot``) per bucket.
    Aggregating first caps each window partition at ``rows_per_language`` rows, even on skewed data.
    """
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
    return (
        examples.groupBy("lang", F.pmod("lot", rows_per_language).alias("slot"))
        .agg(F.min("lot").alias("lot"))
        .withColumn("place", row_number)
        .orderBy("place", "lot", "lang")
        .limit(max_rows)
    )


def fit_languages(
    docs: DataFrame,
    rows_per_language: int = 512,
    reference_bytes: int = 2**16,
    max_training_rows: int = 50_000,
) -> list[LanguageModel]:
    """Build a suffix automaton for each language in ``docs (lang, text)``.

    Samples up to ``rows_per_language`` distinct texts per language and ``max_training_rows`` in
    total. Each language uses up to ``reference_bytes`` of its sample as reference text. The combined
    reference size is capped at 4 MB, which limits the automata sent to tasks to 150 MB. With the
    defaults, each automaton is about 2 MB.

    Rows with a null language or no letters are skipped, texts are deduplicated, and other columns
    are ignored. Empty input returns an empty list.
    """
    examples = (
        docs.select(F.col("lang").cast("string"), sanitized_text().alias("text"))
        .filter(F.col("lang").isNotNull() & has_letter())
        .withColumn("lot", F.xxhash64("text"))
    )
    with materialized(
        _sample_by_language(examples, rows_per_language, max_training_rows), "drawn"
    ) as sample_keys:
        language_count = sample_keys.select("lang").distinct().count()
        max_bytes = min(
            reference_bytes, _MAX_TOTAL_REFERENCE_BYTES // max(language_count, 1)
        )

        def build_automaton(sample: pa.Table) -> pa.Table:
            texts = sample.sort_by("lot")["text"].to_pylist()
            reference = cross_parsing.build_reference_text(texts, max_bytes)
            transitions = cross_parsing.build_transitions(reference).tobytes()
            return pa.table(
                [sample["lang"][:1], [len(reference)], [transitions]],
                ["lang", "n", "moves"],
            )

        automata = (
            examples.join(F.broadcast(sample_keys), ["lang", "lot"], "left_semi")
            .distinct()
            .groupBy("lang")
            .applyInArrow(build_automaton, "lang STRING, n BIGINT, moves BINARY")
            .filter(F.col("n") > 0)
            .collect()
        )
    return [
        LanguageModel(name, length, np.frombuffer(transitions, np.int32).reshape(-1, 3))
        for name, length, transitions in sorted(automata)
    ]


def identify_languages(docs: DataFrame, models: Sequence[LanguageModel]) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, and ``bits_per_byte`` for each ``text``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if ``models`` is
    empty. Ties are broken by model order. Text in an unknown script gets a known language with a
    score near 0. Each row is scored independently on its full text, so duplicate rows are preserved
    with identical results. Empty input returns an empty DataFrame. Existing output columns are
    overwritten.
    """
    return with_kernel_columns(
        docs,
        lambda texts: cross_parsing.predict_languages(models, texts.to_pylist()),
        sanitized_text(),
        "lang_pred STRING, score DOUBLE, bits_per_byte DOUBLE",
    )
