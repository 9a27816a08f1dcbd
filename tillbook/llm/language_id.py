"""Language identification from averaged embeddings of hashed subwords.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (EACL 2017): a
text is represented by the mean of its subword embeddings, and a linear softmax classifier predicts
its language. It is trained with stochastic gradient descent on a bounded sample, and applied to
full texts.

A text is rejected if its calibrated score is too low, or if too few of its subwords were seen in
training, as happens with a language or script that the model wasn't trained on.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from tillbook.functions.columns import fill_null
from tillbook.llm.arrays import concat_text_bytes, iter_text_slices
from tillbook.llm.corpus import UNDETERMINED_LANG
from tillbook.llm.expressions import uniform_hash, expand_struct
from tillbook.llm.unicode_classes import to_jvm_pattern
from tillbook.llm.workspace import stored
from tillbook.operators.joins import lookup_join

LETTER_PATTERN = r"\p{L}"

# Subwords are byte n-grams of these lengths, taken from each word padded with boundary markers.
SUBWORD_BYTES = (2, 3, 4)
BUCKET_BITS = 17
CHUNK_BYTES = 1 << 16

EMBEDDING_DIM = 16
LEARNING_RATE = 1.0

# Training runs enough full epochs to reach TARGET_STEPS, capped at MAX_EPOCHS.
TARGET_STEPS = 40_000
MAX_EPOCHS = 40

# Number of subwords per example. Sizes vary so that the model also learns to handle short texts.
EXAMPLE_SIZES = (8, 16, 32, 64, 128, 256)

# Every nth sampled text of each language is held out for calibration.
CALIBRATION_STRIDE = 5


def _normalize_letters(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters, map all other ASCII bytes to 0, and zero-pad both ends."""
    letters = np.zeros(len(data) + max(SUBWORD_BYTES), np.uint8)
    lowered = data | 32
    letters[1 : len(data) + 1] = lowered * (lowered - ord("a") < 26) + data * (
        data >= 128
    )
    return letters


def _hash_subwords(letters: np.ndarray, start: int, end: int) -> Iterator[np.ndarray]:
    """For each subword length, yield the hash bucket at each position (0 if no subword starts)."""
    byte_windows = np.ndarray(end - start, "<u4", letters, start, (1,)).copy()
    for length in SUBWORD_BYTES:
        subwords = byte_windows << (32 - 8 * length)
        is_subword = subwords != 0
        for offset in range(1, length - 1):
            is_subword &= letters[start + offset : end + offset] != 0
        subwords = (subwords ^ (subwords >> 15)) + length
        yield (
            ((subwords * np.uint32(0x9E3779B1)) >> (32 - BUCKET_BITS)) + 1
        ) * is_subword


def _iter_chunk_bounds(letters: np.ndarray) -> Iterator[tuple[int, int]]:
    size = len(letters) - max(SUBWORD_BYTES)
    for start in range(0, size, CHUNK_BYTES):
        yield start, min(start + CHUNK_BYTES, size)


def _sum_subword_embeddings(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """Sum the lookup table rows of all subwords in each text."""
    data, offsets = concat_text_bytes(texts)
    letters = _normalize_letters(data)
    sums = np.zeros((len(texts), table.shape[1]))
    for i, text_start in enumerate(offsets[:-1].tolist()):
        text_letters = letters[text_start : offsets[i + 1] + max(SUBWORD_BYTES)]
        for start, end in _iter_chunk_bounds(text_letters):
            buckets = np.concatenate(list(_hash_subwords(text_letters, start, end)))
            sums[i] += np.ones(len(buckets), np.float32) @ table.take(buckets, axis=0)
    return sums


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """Per-bucket embeddings, softmax weights and calibration parameters.

    Logits are scaled by `sharpness` * n / (n + `half_evidence`) for a text of n subwords, since a
    mean over few subwords is less reliable than the same mean over many.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_evidence: float = 0.0
    min_score: float = 0.5
    min_familiarity: float = 0.0

    def lookup_table(self) -> np.ndarray:
        """Return one row per bucket: its embedding, a seen-in-training flag and a subword flag."""
        is_subword = np.arange(len(self.embeddings)) > 0
        return np.column_stack(
            [self.embeddings, self.embeddings.any(axis=1), is_subword]
        )

    def assess(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return language probabilities and the seen-subword fraction from summed table rows."""
        counts = np.maximum(sums[:, -1:], 1)
        scale = self.sharpness / (counts + self.half_evidence)
        return (
            _softmax(sums[:, :EMBEDDING_DIM] @ self.weights * scale),
            sums[:, -2] / counts[:, 0],
        )


def _has_letter() -> Column:
    return fill_null(col("text").rlike(to_jvm_pattern(LETTER_PATTERN)), False)


def _build_subword_bags(
    batches: Iterator[pa.RecordBatch], bag_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bags = []
        for row in range(len(batch)):
            letters = _normalize_letters(
                concat_text_bytes(batch["text"][row : row + 1])[0]
            )
            chunks = (
                chunk
                for bounds in _iter_chunk_bounds(letters)
                for chunk in _hash_subwords(letters, *bounds)
            )
            buckets = np.concatenate([chunk[chunk > 0] for chunk in chunks]).astype(
                np.int32
            )
            bags.append(buckets[np.arange(bag_size) * len(buckets) // bag_size])
        yield batch.drop_columns("text").append_column(
            "bag", pa.array(bags, pa.list_(pa.int32()))
        )


def _sample_training_data(docs: DataFrame, max_docs: int, bag_size: int) -> pa.Table:
    """Sample up to `max_docs` texts as bags of subwords, with an equal quota per language."""
    labelled_docs = docs.filter(col("lang").isNotNull()).select(
        "doc_id", "lang", "text"
    )
    lang_counts = stored(labelled_docs.groupBy("lang").count())
    sample_key = (
        uniform_hash("doc_id", "text") * col("count") * (lang_counts.count() / max_docs)
    )
    bags = (
        lookup_join(labelled_docs, lang_counts, ["lang"], spread_by=["doc_id"])
        .select(sample_key.alias("draw"), "lang", "text")
        .filter((col("draw") < 1) & _has_letter())
        .mapInArrow(
            partial(_build_subword_bags, bag_size=bag_size),
            "draw double, lang string, bag array<int>",
        )
    )
    return bags.orderBy("draw", "lang").limit(max_docs).toArrow()


def _train_sgd(
    model: LanguageModel, bags: np.ndarray, labels: np.ndarray, seed: int
) -> None:
    """Train the model in place with single-example SGD and a linearly decaying learning rate."""
    rng = np.random.default_rng(seed)
    embeddings = model.embeddings
    weights = model.weights
    num_steps = len(bags) * min(math.ceil(TARGET_STEPS / len(bags)), MAX_EPOCHS)
    for step, size in enumerate(rng.choice(EXAMPLE_SIZES, num_steps)):
        example_idx = step % len(bags)
        buckets = bags[example_idx, rng.integers(bags.shape[1], size=size)]
        mean_embedding = embeddings[buckets].mean(axis=0)
        grad = _softmax(mean_embedding @ weights)
        grad[labels[example_idx]] -= 1
        grad *= LEARNING_RATE * (1 - step / num_steps)
        embeddings[buckets] -= weights @ grad / size
        weights -= np.outer(mean_embedding, grad) / EMBEDDING_DIM


def _calibrate(
    model: LanguageModel,
    bags: np.ndarray,
    labels: np.ndarray,
    precision: float,
    seed: int,
) -> LanguageModel:
    """Fit the logit scale by maximum likelihood, then set the two rejection thresholds."""
    table = model.lookup_table()
    bags = np.random.default_rng(seed).permuted(bags, axis=1)
    examples = (bag[:size] for size in EXAMPLE_SIZES for bag in bags)
    sums = np.fromiter(
        (table[example].sum(axis=0) for example in examples), (float, table.shape[1])
    )
    labels = np.tile(labels, len(EXAMPLE_SIZES))
    # Label smoothing (Platt's soft targets) keeps the scale finite when nothing is misclassified.
    smoothing = 1 / (len(labels) + 2)

    def loss(candidate: LanguageModel) -> float:
        log_probs = np.log(candidate.assess(sums)[0] + 1e-300)
        return -(
            (1 - smoothing) * log_probs[np.arange(len(log_probs)), labels]
            + smoothing * log_probs.mean(axis=1)
        ).sum()

    param_grid = product(np.geomspace(0.25, 4096, 29), (0, 4, 16, 64))
    model = min(
        (replace(model, sharpness=a, half_evidence=b) for a, b in param_grid), key=loss
    )

    probs, familiarity = model.assess(sums)
    confidence_order = np.argsort(-probs.max(axis=1))
    is_correct = (probs.argmax(axis=1) == labels)[confidence_order]
    meets_precision = np.cumsum(is_correct) >= precision * np.arange(1, len(labels) + 1)
    min_score = model.min_score
    if not meets_precision[-1]:
        min_score = max(
            min_score,
            probs.max(axis=1)[confidence_order][meets_precision].min(initial=1),
        )
    return replace(
        model, min_score=min_score, min_familiarity=np.quantile(familiarity, 0.05) / 2
    )


def train_language_model(
    docs: DataFrame,
    *,
    max_docs: int = 20_000,
    subwords_per_doc: int = 256,
    precision: float = 0.99,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier for `lang` on a bounded sample, split into training and calibration sets.

    The sample has at most `max_docs` documents, with an equal quota per language. Each document
    contributes `subwords_per_doc` subwords spread across its full text. Rows with a null language
    or no letters are skipped. The score threshold is the lowest that achieves `precision` on the
    accepted calibration examples, and is at least 0.5. If there are no usable rows, the returned
    model has no languages.
    """
    sample = _sample_training_data(docs, max_docs, subwords_per_doc)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    weights = np.random.default_rng(seed).normal(size=(EMBEDDING_DIM, len(languages)))
    embeddings = np.zeros(((1 << BUCKET_BITS) + 1, EMBEDDING_DIM), np.float32)
    model = LanguageModel(tuple(languages), embeddings, weights.astype(np.float32))
    if not len(sample):
        return model

    bags = (
        sample["bag"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, subwords_per_doc)
    )
    calibration_mask = np.zeros(len(bags), bool)
    for label in range(len(languages)):
        label_indices = np.flatnonzero(labels == label)
        calibration_mask[
            label_indices[CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE]
        ] = True
    _train_sgd(model, bags[~calibration_mask], labels[~calibration_mask], seed)
    if not calibration_mask.any():
        calibration_mask[:] = True
    return _calibrate(
        model, bags[calibration_mask], labels[calibration_mask], precision, seed
    )


def _predict_batch(
    model: LanguageModel, table: np.ndarray, texts: pa.Array, has_letter: pa.Array
) -> pa.Array:
    is_scorable = has_letter.to_numpy(zero_copy_only=False)
    sums = np.concatenate(
        [
            _sum_subword_embeddings(texts[row_slice], table)
            for row_slice in iter_text_slices(texts)
        ]
    )
    probs, familiarity = model.assess(sums)
    scores = probs.max(axis=1) * is_scorable
    lang_codes = pa.array([*model.languages, UNDETERMINED_LANG], pa.string())
    return pa.StructArray.from_arrays(
        [
            lang_codes.take(
                np.where(is_scorable, probs.argmax(axis=1), len(model.languages))
            ),
            scores,
            (scores < model.min_score) | (familiarity < model.min_familiarity),
        ],
        ["lang_pred", "score", "rejected"],
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the most likely language for each row of `docs` from its full `text`.

    Adds `lang_pred`, its calibrated `score` and a `rejected` flag, replacing columns with the same
    names. Other columns are preserved and don't affect the prediction.

    A text that is null or has no letters is labelled `und`, scored 0 and rejected. The same applies
    to every text if the model has no languages. Ties go to the language that sorts first. Every row
    gets a result, including duplicates and rows with a null id. Empty input returns an empty
    DataFrame.
    """
    if not model.languages:
        defaults = {"lang_pred": UNDETERMINED_LANG, "score": 0.0, "rejected": True}
        return docs.withColumns({name: lit(value) for name, value in defaults.items()})
    broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        local_model = LanguageModel(**broadcast_params.value)
        table = local_model.lookup_table()
        for texts, has_letter in batches:
            yield _predict_batch(local_model, table, texts, has_letter)

    return expand_struct(docs, predict("text", _has_letter()))
