"""Language identification by cross-parsing entropy.

Each language is represented by a size-limited sample of labelled text. A document is parsed into the longest phrases
found in each sample. A phrase's cost includes the bits needed to encode its offset in the sample, which normalizes
for sample size. The language with the lowest total encoding cost is predicted.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    substring,
    when,
    xxhash64,
)

from tabflow.llm import arrays
from tabflow.llm.corpus import arrow_text_udf
from tabflow.llm.cross_parsing import count_phrases, normalize_letters, phrase_table
from tabflow.workspace import TooManyRowsError, collect_at_most

UNDETERMINED = "und"
MIN_SCORE = 0.5

_LETTER = r"\p{L}"
# Bits to encode a phrase's length (in addition to its offset), and to encode a literal byte with no language model.
_LENGTH_BITS = _LITERAL_BITS = 8
# Cost reduction in bits that doubles a language's odds. One fewer phrase multiplies the odds by about seven.
_BITS_PER_DOUBLING = 8


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier backed by one normalized text sample per language."""

    samples: dict[str, bytes]

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        sample_rows: int = 256,
        sample_bytes: int = 2**15,
        max_languages: int = 64,
    ) -> "LanguageIdentifier":
        """Fit on the ``text`` and ``lang`` columns, ignoring duplicates and rows with no label or no letters.

        Each language's sample holds up to ``sample_bytes``, drawn evenly from at most ``sample_rows`` texts selected
        by hash. Raises ``TooManyRowsError`` if ``max_languages`` is exceeded, since all samples are broadcast.
        """
        valid_docs = labelled_docs.filter(
            col("lang").isNotNull() & col("text").rlike(_LETTER)
        )
        valid_docs = valid_docs.select(
            col("lang").cast("string").alias("lang"),
            xxhash64("text").alias("draw"),
            "text",
        )
        # Taking the minimum hash per bucket gives a uniform sample and allows partial aggregation before the shuffle.
        sample_hashes = valid_docs.groupBy("lang", pmod("draw", lit(sample_rows))).agg(
            F.min("draw").alias("draw")
        )
        sample_hashes = collect_at_most(
            sample_hashes.select("lang", "draw"),
            max_languages * sample_rows,
            "sample texts",
        )
        if len(sample_hashes["lang"].unique()) > max_languages:
            raise TooManyRowsError(f"Expected at most {max_languages} languages")

        sampled_docs = valid_docs.join(
            broadcast(labelled_docs.sparkSession.createDataFrame(sample_hashes)),
            ["lang", "draw"],
            "left_semi",
        )
        start = (
            pmod("draw", greatest(length("text") - sample_bytes, lit(0)) + 1).cast(
                "int"
            )
            + 1
        )
        excerpts = sampled_docs.withColumn(
            "text", make_valid_utf8(substring("text", start, lit(sample_bytes)))
        )

        def build_sample(group_key: tuple[pa.Scalar, ...], texts: pa.Table) -> pa.Table:
            sample = _sample_texts_evenly(
                texts.sort_by("draw")["text"].combine_chunks(), sample_bytes
            )
            return pa.table({"lang": pa.array(group_key), "sample": [sample]})

        samples = (
            excerpts.distinct()
            .groupBy("lang")
            .applyInArrow(build_sample, "lang string, sample binary")
            .collect()
        )
        return cls({lang: bytes(sample) for lang, sample in sorted(samples)})

    def label(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and a confidence ``score`` (0 to 1), which is low for ambiguous or unrecognized text.

        Each row is classified independently on its full text, regardless of id or duplicates. Existing output columns
        are overwritten and all others are preserved. Text that is null or has no letters is labelled ``und`` with
        score 0, as is all text if the model has no languages. Ties are broken alphabetically. Empty input returns an
        empty DataFrame.
        """
        return docs.withColumns(self._prediction(docs))

    def keep_identified(
        self, docs: DataFrame, min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Filter to rows that contain a letter and, if the model has any languages, score at least ``min_score``."""
        is_confident = (
            self._prediction(docs)["score"] >= min_score if self.samples else lit(True)
        )
        return docs.filter(col("text").rlike(_LETTER) & is_confident)

    def _prediction(self, docs: DataFrame) -> dict[str, Column]:
        defaults = {"lang_pred": lit(UNDETERMINED), "score": lit(0.0)}
        if not self.samples:
            return defaults
        tables = docs.sparkSession.sparkContext.broadcast(
            list(map(phrase_table, self.samples.values()))
        )
        phrase_bits = _LENGTH_BITS + np.log2(list(map(len, self.samples.values())))
        predict = partial(_predict, list(self.samples), phrase_bits, tables)
        prediction = arrow_text_udf(predict, "lang_pred string, score double")(
            make_valid_utf8("text")
        )
        has_letter = col("text").rlike(_LETTER)
        return {
            name: when(has_letter, prediction[name]).otherwise(default)
            for name, default in defaults.items()
        }


def _sample_texts_evenly(texts: pa.Array, byte_budget: int) -> bytes:
    """Concatenate each text's middle slice, up to ``byte_budget`` in total. Unused quota goes to the longer texts."""
    data, bounds = normalize_letters(texts)
    excerpts = []
    for text_bytes in sorted(
        (data[start:end] for start, end in pairwise(bounds)), key=len
    ):
        excerpt_size = min(len(text_bytes), byte_budget // (len(texts) - len(excerpts)))
        excerpts.append(
            text_bytes[(len(text_bytes) - excerpt_size) // 2 :][:excerpt_size]
        )
        byte_budget -= excerpt_size
    return np.concatenate(excerpts).tobytes()


def _predict(
    languages: list[str], phrase_bits: np.ndarray, tables: Broadcast, texts: pa.Array
) -> pa.StructArray:
    data, bounds = normalize_letters(texts)
    language_costs = count_phrases(data, bounds, tables.value) * phrase_bits
    # Include literal encoding as a baseline so that text in a script missing from every sample gets a low score.
    all_costs = np.column_stack([language_costs, _LITERAL_BITS * np.diff(bounds)])
    odds = np.exp2(
        (all_costs.min(axis=1, keepdims=True) - all_costs) / _BITS_PER_DOUBLING
    )
    score = odds[:, :-1].max(axis=1) / odds.sum(axis=1)
    return arrays.struct_array(
        lang_pred=pa.array(languages).take(language_costs.argmin(axis=1)), score=score
    )
