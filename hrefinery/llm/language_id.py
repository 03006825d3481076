"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter is assigned a random bipolar (+1/-1) vector. An n-gram is encoded by rotating its letter vectors by
position and multiplying them (binding). A text or language is the sum of its n-gram vectors (bundling), weighted by
the square root of their counts so that frequent n-grams do not dominate. The predicted language is the one whose
prototype has the highest cosine similarity.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrefinery.llm.batches import (
    cache_per_worker,
    release_freed_memory,
    slice_text_columns,
    with_computed_columns,
)
from hrefinery.llm.corpus import whole_text
from hrefinery.llm.folding import SPACE, WordNormaliser

UNDETERMINED = "und"

# A prime below 2**13. Letters whose code points differ by a multiple of it share a vector.
_LETTER_VECTORS = 8191
_LETTER_BITS = 13
_NGRAM_SIZE = 3
_SUMMANDS_PER_BYTE = 255
_MAX_LANGUAGES = 2048
_PARTIAL_SUMS_PER_MERGE = 256
# A text's size bucket is the bit length of its distinct trigram count, so repeated words do not inflate it.
_SIZE_BUCKET_COUNT = _NGRAM_SIZE * _LETTER_BITS + 1
# Other languages in the same script reach about 0.3 of a language's baseline score.
_MIN_BASELINE_SCORE_RATIO = 0.45
_PREDICTION_FIELDS = "lang_pred string", "score double", "size int"


@dataclass(frozen=True)
class LanguageProfiles:
    """One unit-length prototype per language, in the order of ``languages``, and the seed for the letter vectors."""

    languages: list[str]
    prototypes: np.ndarray
    seed: int


def learn_profiles(
    labelled_docs: DataFrame, dimensions: int = 2048, seed: int = 0
) -> LanguageProfiles:
    """Build one prototype per ``lang`` from the letter trigrams in ``text``. Rows are not deduplicated.

    Rows with a null language or no letters are ignored, and empty input yields no prototypes. Counts are
    pre-aggregated in each task before the shuffle, and integer sums make the result independent of partitioning.
    Raises ``ValueError`` for more than 2,048 languages, which bounds the data collected and broadcast.
    """
    get_space = cache_per_worker(
        labelled_docs.sparkSession, _HypervectorSpace, dimensions, seed
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, batch in _split_by_language(batches):
            for chunk in slice_text_columns(batch["text"]):
                ngrams, counts = np.unique(
                    np.concatenate(get_space().grams(batch["text"][chunk])),
                    return_counts=True,
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "gram": ngrams,
                        "count": counts,
                    }
                )

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for lang, batch in _split_by_language(batches):
            sums[lang] = sums.get(lang, 0) + get_space().bundle(
                batch["gram"].to_numpy(), batch["count"].to_numpy()
            )
        yield from (
            pa.record_batch({"lang": [lang], "vector": [vector]})
            for lang, vector in sums.items()
        )

    texts = labelled_docs.filter("lang IS NOT NULL").select(
        "lang", whole_text().alias("text")
    )
    partial_counts = texts.mapInArrow(
        count_ngrams, "lang string, gram bigint, count bigint"
    )
    ngram_counts = partial_counts.groupBy("lang", "gram").agg(
        F.sum("count").alias("count")
    )
    partial_sums = ngram_counts.mapInArrow(
        bundle_partition, "lang string, vector array<bigint>"
    )
    zeros = F.array_repeat(F.lit(0).cast("bigint"), dimensions)
    vector_sum = F.aggregate(
        F.collect_list("vector"),
        zeros,
        lambda acc, vec: F.zip_with(acc, vec, lambda x, y: x + y),
    )
    merge_key = F.floor(F.spark_partition_id() / _PARTIAL_SUMS_PER_MERGE)
    merged = (
        partial_sums.withColumn("merge", merge_key)
        .groupBy("lang", "merge")
        .agg(vector_sum.alias("vector"))
    )
    profile_rows = (
        merged.groupBy("lang")
        .agg(vector_sum.alias("vector"))
        .orderBy("lang")
        .take(_MAX_LANGUAGES + 1)
    )
    if len(profile_rows) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} values")
    vectors = np.array([row.vector for row in profile_rows], np.float64).reshape(
        -1, dimensions
    )
    return LanguageProfiles(
        [row.lang for row in profile_rows], _l2_normalise(vectors), seed
    )


def with_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred``, predicted from the full ``text`` only, and ``score``, the cosine similarity clipped to [0, 1].

    Null texts and texts without letters get ``und`` and 0, as do all texts if ``profiles`` is empty. Ties are
    broken by language name. All rows are preserved, and existing columns with these two names are replaced.
    """
    return _with_predictions(docs, profiles, "lang_pred string", "score double")


def _with_predictions(
    docs: DataFrame, profiles: LanguageProfiles, *fields: str
) -> DataFrame:
    """Add one column per entry in ``fields``: the predicted language, score and size bucket, in that order."""
    spark = docs.sparkSession
    languages = profiles.languages
    get_space = cache_per_worker(
        spark, _HypervectorSpace, profiles.prototypes.shape[1], profiles.seed
    )
    prototypes = spark.sparkContext.broadcast(profiles.prototypes)

    def classify(ngrams: np.ndarray) -> tuple[str, float, int]:
        if not len(ngrams) or not languages:
            return UNDETERMINED, 0.0, 0
        unique_ngrams, counts = np.unique(ngrams, return_counts=True)
        scores = prototypes.value @ _l2_normalise(
            get_space().bundle(unique_ngrams, counts)
        )
        return (
            languages[scores.argmax()],
            min(max(float(scores.max()), 0.0), 1.0),
            len(unique_ngrams).bit_length(),
        )

    def predict(texts: pa.Array) -> list[tuple]:
        return list(zip(*map(classify, get_space().grams(texts)), strict=True))[
            : len(fields)
        ]

    return with_computed_columns(docs, predict, ", ".join(fields), whole_text())


def learn_baseline_scores(
    labelled_docs: DataFrame, profiles: LanguageProfiles
) -> dict[str, list[float]]:
    """Return the mean score of correctly classified rows for each language and size bucket.

    Scores increase with text size, so empty buckets are forward-filled from the next smaller one, or default to 0.
    """
    scored = _with_predictions(
        labelled_docs.filter("lang IS NOT NULL").select("lang", "text"),
        profiles,
        *_PREDICTION_FIELDS,
    )
    means = (
        scored.filter("lang = lang_pred")
        .groupBy("lang", "size")
        .agg(F.avg(F.col("score").cast("decimal(7, 6)")))
    )
    baselines = {lang: [0.0] * _SIZE_BUCKET_COUNT for lang in profiles.languages}
    for lang, bucket, mean in sorted(means.collect()):
        baselines[lang][bucket:] = [float(mean)] * (_SIZE_BUCKET_COUNT - bucket)
    return baselines


def keep_known_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.05,
    min_chars_to_score: int = 20,
    usual_scores: dict[str, list[float]] | None = None,
) -> DataFrame:
    """Filter to rows whose text matches a known language, leaving their columns unchanged.

    Drops texts that have no letters or score below ``min_score``, which defaults to about twice the chance
    similarity of unrelated 2,048-dimensional vectors. One or two words can score that low in any language, so texts
    shorter than ``min_chars_to_score`` only need to contain a letter, as do all texts if ``profiles`` is empty.

    This threshold alone does little more than distinguish scripts. With ``usual_scores`` from
    :func:`learn_baseline_scores`, a text must also score at least ``0.45 * baseline - min_score``, using the baseline
    for its predicted language and size bucket.
    """
    if not profiles.languages:
        return docs.filter(whole_text().rlike(r"\p{L}"))
    scored = _with_predictions(
        docs.select(F.struct("*").alias("row"), "text"), profiles, *_PREDICTION_FIELDS
    )
    baselines = F.from_json(
        F.lit(json.dumps(usual_scores or {})), "map<string, array<double>>"
    )
    baseline = F.get(F.try_element_at(baselines, scored.lang_pred), scored.size)
    threshold = F.greatest(
        F.lit(min_score), _MIN_BASELINE_SCORE_RATIO * baseline - min_score
    )
    is_accepted = (scored.score >= threshold) | (F.length("text") < min_chars_to_score)
    return scored.filter((scored.lang_pred != UNDETERMINED) & is_accepted).select(
        "row.*"
    )


class _HypervectorSpace:
    """Letter vectors stored as packed bits, where a set bit represents -1 and XOR implements multiplication."""

    def __init__(self, dimensions: int, seed: int):
        self._dimensions = dimensions
        self._folder = WordNormaliser(np.char.isalpha)
        letter_vectors = np.random.RandomState(seed).randint(
            0, 2, (_LETTER_VECTORS, dimensions), np.uint8
        )
        self._rotated = [
            np.packbits(np.roll(letter_vectors, pos, axis=1), axis=1)
            for pos in range(_NGRAM_SIZE)
        ]

    def grams(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's trigrams of letters and word boundaries, encoded as integers."""
        code_points, offsets = self._folder.fold(texts.to_pylist())
        letter_ids = np.pad(
            code_points % _LETTER_VECTORS, (0, _NGRAM_SIZE), constant_values=SPACE
        ).astype(np.int64)
        ngrams = sum(
            letter_ids[pos : pos + len(code_points)] << pos * _LETTER_BITS
            for pos in range(_NGRAM_SIZE)
        )
        return [
            ngrams[start : max(start, stop - _NGRAM_SIZE + 1)]
            for start, stop in pairwise(offsets.tolist())
        ]

    def bundle(self, ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Compute the weighted sum of the n-gram vectors, processing one bit of the weights at a time."""
        weights = np.rint(np.sqrt(counts)).astype(np.int64)
        letter_ids = (
            ngrams >> _LETTER_BITS * np.arange(_NGRAM_SIZE)[:, None]
            & (1 << _LETTER_BITS) - 1
        )
        negative_weights = np.zeros(self._dimensions, np.int64)
        for bit in range(int(weights.max(initial=0)).bit_length()):
            selected_ids = letter_ids.compress(weights >> bit & 1, axis=1)
            for start in range(0, selected_ids.shape[1], _SUMMANDS_PER_BYTE):
                chunk = selected_ids[:, start : start + _SUMMANDS_PER_BYTE]
                ngram_vectors = reduce(
                    np.bitwise_xor,
                    [
                        vectors.take(ids, axis=0)
                        for vectors, ids in zip(self._rotated, chunk)
                    ],
                )
                bit_counts = np.add.reduce(
                    np.unpackbits(ngram_vectors).reshape(len(ngram_vectors), -1),
                    dtype=np.uint8,
                )
                negative_weights += bit_counts[: self._dimensions] * np.int64(1 << bit)
        return weights.sum() - 2 * negative_weights


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for lang in batch["lang"].unique():
            yield lang.as_py(), batch.filter(pc.equal(batch["lang"], lang))
        release_freed_memory()


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1)
