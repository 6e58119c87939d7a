"""Language identification with a byte-level bidirectional GRU.

Text is lowercased and split into windows that cover all of its bytes. The network classifies
every position, and the probabilities at letter positions are averaged per document. The model is
trained on a bounded sample and then serialized with each task (about 50 kB).
"""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from cargolens.errors import ConfigurationError
from cargolens.functions.draws import DEFAULT_SEED, random_uniform
from cargolens.llm import gru
from cargolens.llm.batches import apply_kernel, sanitize_text
from cargolens.llm.columns import column
from cargolens.operators.ordering import top_n_per_key

UNDETERMINED = "und"
WINDOW_BYTES = 64
INFERENCE_BATCH_SIZE = 1024
TRAINING_BATCH_SIZE = 128
LEARNING_RATE = 0.05


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier, holding its language labels and GRU weights."""

    languages: tuple[str, ...]
    weights: gru.Weights

    def predict(self, text: Column | str, allow_mixed: bool = False) -> Column:
        """Predict the text's most probable `lang`, with its mean probability as `score`.

        With `allow_mixed`, each window contributes its own top language to the score, so text that
        mixes several known languages scores as high as monolingual text.

        Ties go to the language that sorts first. Text that is null or has no letters gets `und`
        with score 0, as does all text if the model has no languages. Text is never truncated.
        Each input row produces one prediction, including duplicates, so empty input gives empty
        output. Other columns are ignored.
        """
        kernel = partial(self._predict, allow_mixed=allow_mixed)
        return apply_kernel(kernel, sanitize_text(text), "lang string, score double")

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return mean-pooled probabilities shaped (text, language)."""
        return self._pool(texts)[0]

    def _pool(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text mean probabilities of each language and of each window's top language."""
        windows, text_indices = _to_byte_windows(_to_lowercase_bytes(texts))
        prob_sums = np.zeros((len(texts), len(self.languages)))
        max_prob_sums = np.zeros(len(texts))
        for start in range(0, len(windows), INFERENCE_BATCH_SIZE):
            batch_slice = slice(start, start + INFERENCE_BATCH_SIZE)
            batch = np.ascontiguousarray(windows[batch_slice].T)
            probs = gru.predict_proba(self.weights, batch)
            pooled = np.einsum(
                "plw,pw->wl", probs, _is_letter(batch).astype(probs.dtype)
            )
            np.add.at(prob_sums, text_indices[batch_slice], pooled)
            np.add.at(max_prob_sums, text_indices[batch_slice], pooled.max(axis=1))
        letter_counts = np.maximum(prob_sums.sum(axis=1), np.finfo(float).tiny)
        return prob_sums / letter_counts[:, None], max_prob_sums / letter_counts

    def _predict(self, texts: pa.Array, allow_mixed: bool) -> pa.Array:
        lang_indices = np.zeros(len(texts), int)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(False)
            probs, mixed_scores = self._pool(texts.filter(has_letter))
            lang_indices[has_letter] = 1 + probs.argmax(axis=1)
            scores[has_letter] = mixed_scores if allow_mixed else probs.max(axis=1)
        predicted_langs = pa.array([UNDETERMINED, *self.languages]).take(lang_indices)
        return pa.StructArray.from_arrays(
            [predicted_langs, scores.round(4)], ["lang", "score"]
        )


def fit_language_model(
    docs: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    sample_size: int = 4000,
    excerpt_chars: int = 1024,
    units: int = 8,
    steps: int = 300,
    seed: int = DEFAULT_SEED,
) -> LanguageModel:
    """Fit the network on at most `sample_size` labelled excerpts of `excerpt_chars` characters.

    The sample is stratified evenly by language and drawn from all rows by text hash, so neither
    partitioning nor duplicates affect the model. Rows with no label or no letters are ignored; if
    no rows remain, the model has no languages. Increase `units` and `steps` for many languages.
    """
    text = sanitize_text(column(text_column))
    lang = column(label_column).cast("string")
    rows = docs.select(text.alias("text"), lang.alias("lang"))
    labelled = rows.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    sample = _sample(labelled, sample_size, excerpt_chars, seed)
    languages = tuple(sorted({row.lang for row in sample}))
    rng = np.random.default_rng(seed)
    weights = gru.init_weights(units, len(languages), rng)
    if len(languages) > 1:
        excerpts = _to_lowercase_bytes(pa.array([row.excerpt for row in sample]))
        labels = np.array([languages.index(row.lang) for row in sample])
        learning_rates = np.linspace(LEARNING_RATE, 0, steps, endpoint=False)
        weights = gru.train(
            weights, _sample_training_batches(excerpts, labels, rng), learning_rates
        )
    return LanguageModel(languages, weights)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
    text_column: str = "text",
    allow_mixed: bool = False,
) -> DataFrame:
    """Keep rows whose predicted language is in `languages` with a score of at least `min_score`.

    Rows are returned unchanged, and `languages` defaults to all of the model's languages. With
    `allow_mixed`, passages in the model's other languages also count towards the score.
    """
    prediction = model.predict(column(text_column), allow_mixed)
    allowed_langs = list(model.languages if languages is None else languages)
    return docs.filter(
        prediction["lang"].isin(allowed_langs) & (prediction["score"] >= min_score)
    )


def _sample(
    labelled: DataFrame, sample_size: int, excerpt_chars: int, seed: int
) -> list[Row]:
    """Collect a sample of excerpts, stratified by language.

    Downsample each language to about twice its quota before the shuffle, then keep the rows with
    the smallest random draws.
    """
    with_draws = labelled.withColumn(
        "draw", random_uniform(col("text"), seed, "language sample")
    )
    counts = (
        with_draws.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .take(sample_size + 1)
    )
    if len(counts) > sample_size:
        raise ConfigurationError(
            f"a sample of {sample_size} texts cannot hold one of each language"
        )
    if not counts:
        return []
    quota = sample_size // len(counts)
    fractions = [
        lit(item) for lang, count in counts for item in (lang, (2 * quota + 20) / count)
    ]
    downsampled = with_draws.filter(col("draw") < create_map(*fractions)[col("lang")])
    start = pmod(xxhash64("text"), greatest(length("text") - excerpt_chars + 1, lit(1)))
    excerpt = substring("text", start.cast("int") + 1, excerpt_chars)
    excerpts = downsampled.select("lang", "draw", excerpt.alias("excerpt")).distinct()
    return sorted(top_n_per_key(excerpts, ["lang"], ["draw"], quota, "place").collect())


def _sample_training_batches(
    excerpts: Sequence[bytes], labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield class-balanced batches of random windows, some truncated to mimic the end of a text."""
    sample_weights = 1 / np.bincount(labels)[labels]
    max_starts = np.array([max(0, len(excerpt) - WINDOW_BYTES) for excerpt in excerpts])
    while True:
        indices = rng.choice(
            len(excerpts), TRAINING_BATCH_SIZE, p=sample_weights / sample_weights.sum()
        )
        starts = rng.integers(max_starts[indices] + 1)
        ends = starts + np.minimum(
            rng.integers(4, 3 * WINDOW_BYTES, len(indices)), WINDOW_BYTES
        )
        windows, _ = _to_byte_windows(
            [excerpts[i][start:end] for i, start, end in zip(indices, starts, ends)]
        )
        yield windows.T, labels[indices], _is_letter(windows.T)


def _to_lowercase_bytes(texts: pa.Array) -> list[bytes]:
    return pc.utf8_lower(texts).cast(pa.binary()).to_pylist()


def _to_byte_windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as zero-padded rows of `WINDOW_BYTES` bytes, and each row's text index."""
    window_counts = [-(-len(text) // WINDOW_BYTES) for text in texts]
    padded = b"".join(
        text.ljust(n * WINDOW_BYTES, b"\0") for text, n in zip(texts, window_counts)
    )
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES), text_indices


def _is_letter(windows: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are a-z or part of a non-ASCII character."""
    return (windows >= ord("a")) & (windows <= ord("z")) | (windows >= 0x80)
