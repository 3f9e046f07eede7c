"""Compression-based language identification: predict the language whose dictionary compresses a text best."""

from __future__ import annotations

import string
from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillharbor.llm.arrays import strings
from skillharbor.llm.frames import sample_excerpt, sample_texts, sanitize_utf8
from skillharbor.operators.skew import spread
from skillharbor.runtime import collect_bounded

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MIN_MARGIN = 0.01
# The margin that maps to a score of 0.5.
EVEN_MARGIN = 0.03
# Compress long texts in blocks; otherwise back-references into the text itself would outweigh the dictionary.
BLOCK_BYTES = 2048
_NOT_LETTERS = (string.digits + string.punctuation).encode()
_TO_SPACES = bytes.maketrans(_NOT_LETTERS, b" " * len(_NOT_LETTERS))


def _normalize_text(text: str) -> bytes:
    """Lowercase the text and collapse each run of whitespace, ASCII digits and punctuation into one space."""
    return b" ".join(text.lower().encode().translate(_TO_SPACES).split())


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        window_log=19,
        hash_log=17,
        chain_log=17,
        search_log=3,
        min_match=5,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _predict_language(
    text: str, compressors: dict[str, zstandard.ZstdCompressor]
) -> tuple[str, float | None]:
    """Return the language with the smallest compressed size and its margin, the fraction saved over the runner-up."""
    if not compressors or not any(map(str.isalpha, text)):
        return UNDETERMINED, None
    normalized = _normalize_text(text)
    blocks = [
        normalized[start : start + BLOCK_BYTES]
        for start in range(0, len(normalized), BLOCK_BYTES)
    ]
    sizes = sorted(
        (sum(map(len, map(codec.compress, blocks))), lang)
        for lang, codec in compressors.items()
    )
    return sizes[0][1], 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one zstandard raw-content dictionary per language."""

    dictionaries: dict[str, bytes]

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        sample_texts_per_language: int = 512,
        excerpt_chars: int = 512,
    ) -> LanguageModel:
        """Build the dictionaries from excerpts of a bounded sample of distinct ``text`` values per ``lang``.

        Rows with a null language or no letters are ignored. Collecting more than MAX_LANGUAGES full samples
        raises an error, which bounds the size of the model sent to tasks.
        """
        training_docs = labelled_docs.select("lang", "text").filter(
            F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
        )
        sample = sample_texts(
            training_docs,
            ["lang"],
            sample_texts_per_language,
            sample_excerpt(F.col("text"), excerpt_chars),
        )
        excerpts = defaultdict(list)
        for lang, _, text in sorted(
            collect_bounded(
                sample, "excerpts", MAX_LANGUAGES * sample_texts_per_language
            )
        ):
            excerpts[lang].append(_normalize_text(text))
        return cls(
            {lang: b" ".join([b"", *texts, b""]) for lang, texts in excerpts.items()}
        )

    def best_language(self, text: Column) -> Column:
        """Return a struct of the predicted ``lang`` and its ``margin`` over the runner-up (null for ``und``)."""

        @F.arrow_udf("lang string, margin double")
        def predict_batch(texts: pa.Array) -> pa.Array:
            compressors = {
                lang: _build_compressor(content)
                for lang, content in self.dictionaries.items()
            }
            predictions = [
                _predict_language(text, compressors) for text in strings(texts)
            ]
            return pa.array(
                predictions,
                pa.struct([("lang", pa.string()), ("margin", pa.float64())]),
            )

        return predict_batch(sanitize_utf8(text))


def _is_confident(margin: Column, min_margin: float) -> Column:
    return F.coalesce(margin >= min_margin, F.lit(False))


def identify_language(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Predict the language of each row, returning doc_id, lang_pred, score (0 to 1), margin and rejected.

    Predictions use the full ``text`` and nothing else. A text is rejected if its margin is below ``min_margin``.
    Ties go to the language that sorts first and have margin 0. If the text is null or has no letters, or the
    model has no languages, the row is rejected as ``und`` with score 0. Duplicate rows get identical results,
    invalid UTF-8 is replaced with U+FFFD, other columns are ignored, and empty input returns no rows.
    """
    predictions = spread(docs.select("doc_id", "text")).select(
        "doc_id", model.best_language(F.col("text")).alias("best")
    )
    margin = F.coalesce("best.margin", F.lit(0.0))
    return predictions.select(
        "doc_id",
        F.col("best.lang").alias("lang_pred"),
        (margin / (margin + EVEN_MARGIN)).alias("score"),
        margin.alias("margin"),
        (~_is_confident(F.col("best.margin"), min_margin)).alias("rejected"),
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Filter out the rows that ``identify_language`` would reject, preserving all columns."""
    return docs.filter(
        _is_confident(model.best_language(F.col("text"))["margin"], min_margin)
    )
