"""Document scoring by marginal probability under a unigram subword language model.

Pieces never span whitespace, so a document's probability is the product of its word and EOS
(end-of-sequence) probabilities. The lattice is therefore evaluated once per distinct word in the
corpus. Frequent words are resolved through a size-bounded lookup table in every task, and the rest
through a join that has no hot keys.
"""

import math
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
)
from sentencepiece import SentencePieceProcessor

from bindery.llm.arrays import to_list_array
from bindery.llm.corpus import sanitized_text
from bindery.llm.lattice import Lattice
from bindery.llm.texts import Columns, map_chunks, apply_text_udf, split_on_whitespace
from bindery.scratch import materialize, staged

_SUM_COLUMNS = ("n_known", "base_score", "score")

# Words longer than this count as multiple slots in the per-task lookup table.
_BYTES_PER_SLOT = 64


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces and their probabilities. The first piece is empty and represents EOS."""

    pieces: list[bytes]
    probabilities: np.ndarray


def read_vocabulary(model_file: str) -> Vocabulary:
    """Load the pieces of a SentencePiece model and convert their scores to probabilities.

    Unigram scores are log probabilities. BPE scores are negated ranks, which are converted using
    Zipf's law. EOS and the single-byte fallback pieces get the probability of the rarest piece.
    """
    model = SentencePieceProcessor(model_file=model_file)
    special_token_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        i
        for i in range(len(model))
        if not any(check(i) for check in special_token_checks)
    ]
    scores = np.array([model.get_score(i) for i in ids])
    are_ranks = np.array_equal(scores, scores.round())
    weights = 1 / (1 + np.minimum(-scores, len(model))) if are_ranks else np.exp(scores)
    piece_weights = Counter(
        dict.fromkeys([b"", *(bytes([b]) for b in range(256))], weights.min())
    )
    for piece, weight in zip(model.id_to_piece(ids), weights):
        piece_weights[piece.replace("▁", " ").encode()] += weight
    return Vocabulary(
        list(piece_weights),
        np.array(list(piece_weights.values())) / piece_weights.total(),
    )


def score_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    learn_from: Column,
    passes: int = 2,
    prior_pieces: float = 10_000.0,
    resident_words: int = 1 << 18,
) -> DataFrame:
    """Compute each document's log10 probability ``score``, marginalized over all segmentations.

    Tokenization lowercases A-Z, splits on ASCII whitespace and appends an EOS token, so empty or
    null text has one token. Piece probabilities are fitted by ``passes`` EM iterations on the rows
    matching ``learn_from``, using the vocabulary as a prior worth ``prior_pieces`` pseudocounts.
    With zero passes or no training rows, the vocabulary's probabilities are used unchanged.

    The result also includes a word-level baseline: ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens`` (total training tokens) and ``base_score`` (log10 probability with
    add-one smoothing). ``resident_words`` caps the per-task lookup table and does not affect the
    result.
    """
    lattice = Lattice(vocabulary.pieces)
    with staged(_count_words(documents, learn_from), "word-counts") as word_counts:
        n_train_docs = documents.filter(learn_from).count()
        train_counts = word_counts.filter("n_train > 0")
        n_words, n_distinct = train_counts.agg(F.sum("n_train"), count("*")).first()
        train_tokens = (n_words or 0) + n_train_docs
        log_total = math.log10(train_tokens + n_distinct + bool(n_train_docs) + 1)
        log_probs = np.log(vocabulary.probabilities)
        for _ in range(passes):
            piece_counts = _compute_expected_counts(train_counts, lattice, log_probs)
            piece_counts[0] = n_train_docs
            piece_counts += prior_pieces * vocabulary.probabilities
            log_probs = np.log(piece_counts / piece_counts.sum())
        word_scores = materialize(
            _score_words(word_counts, lattice, log_probs, log_total), "word-scores"
        )
    return _sum_word_scores(documents, word_scores, resident_words).select(
        "doc_id",
        (col("n_words") + 1).alias("n_tokens"),
        (col("n_known") + int(n_train_docs > 0)).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (col("base_score") + (math.log10(n_train_docs + 1) - log_total)).alias(
            "base_score"
        ),
        (col("score") + float(log_probs[0] / math.log(10))).alias("score"),
    )


def get_most_frequent_words(words: DataFrame, limit: int) -> pa.Table:
    """Return the words with the highest count ``n`` per slot, using at most ``limit`` slots.

    The cutoff is a power of two, so no tie-breaking is needed. Long but very common words, such as
    a URL in a footer, are included and so never become hot join keys.
    """
    slots = ceil(octet_length("word") / _BYTES_PER_SLOT)
    freq_bucket = floor(log2(col("n") / slots))
    buckets = sorted(
        words.groupBy(freq_bucket).agg(F.sum(slots)).collect(), reverse=True
    )
    cumulative_slots = accumulate(n_slots for _, n_slots in buckets)
    top_buckets = [
        bucket for (bucket, _), size in zip(buckets, cumulative_slots) if size <= limit
    ]
    return (
        words.filter(freq_bucket.isin(top_buckets)).drop("n").toArrow().combine_chunks()
    )


def _count_words(documents: DataFrame, learn_from: Column) -> DataFrame:
    """Count each ``word`` across all documents (``n``) and training documents (``n_train``)."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        words = split_on_whitespace(pc.ascii_lower(batch["text"]))
        train_codes = words.codes[np.repeat(np.asarray(batch["learn"]), words.counts)]
        return {
            "word": words.vocabulary,
            "n": np.bincount(words.codes),
            "n_train": np.bincount(train_codes, minlength=len(words.vocabulary)),
        }

    flagged_docs = documents.select(
        sanitized_text(), learn_from.eqNullSafe(True).alias("learn")
    )
    partial_counts = map_chunks(
        flagged_docs, count_batch, "word string, n long, n_train long"
    )
    return partial_counts.groupBy("word").agg(
        F.sum("n").alias("n"), F.sum("n_train").alias("n_train")
    )


def _compute_expected_counts(
    word_counts: DataFrame, lattice: Lattice, log_probs: np.ndarray
) -> np.ndarray:
    def count_batch(batch: pa.RecordBatch) -> Columns:
        counts = lattice.expected_uses(
            batch["word"], batch["n_train"].to_numpy(), log_probs
        )
        return {"piece": np.flatnonzero(counts), "uses": counts[counts > 0]}

    partial_counts = map_chunks(
        word_counts, count_batch, "piece long, uses double", sized_by="word"
    )
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    piece_counts = np.zeros(len(log_probs))
    piece_counts[totals["piece"].to_numpy()] = totals["uses"].to_numpy()
    return piece_counts


def _score_words(
    word_counts: DataFrame, lattice: Lattice, log_probs: np.ndarray, log_total: float
) -> DataFrame:
    def score_batch(batch: pa.RecordBatch) -> Columns:
        n_train = batch["n_train"].to_numpy()
        return {
            "word": batch["word"],
            "n": batch["n"],
            "n_known": np.minimum(n_train, 1),
            "base_score": np.log10(n_train + 1) - log_total,
            "score": lattice.log_likelihoods(batch["word"], log_probs) / math.log(10),
        }

    schema = "word string, n long, n_known long, base_score double, score double"
    return map_chunks(word_counts, score_batch, schema, sized_by="word")


def _sum_word_scores(
    documents: DataFrame, word_scores: DataFrame, resident_words: int
) -> DataFrame:
    lookup_table = get_most_frequent_words(word_scores, resident_words)

    def look_up_scores(texts: pa.Array) -> Columns:
        words = split_on_whitespace(pc.ascii_lower(texts))
        lookup_idx = (
            pc.index_in(words.vocabulary, lookup_table["word"]).fill_null(-1).to_numpy()
        )
        is_rare = (lookup_idx < 0)[words.codes]
        rare_words = words.vocabulary.take(words.codes[is_rare])
        values = {
            name: np.append(lookup_table[name].to_numpy(), 0)[lookup_idx]
            for name in _SUM_COLUMNS
        }
        return {
            "n_words": words.counts,
            **{
                name: words.sum_by_text(values[name][words.codes])
                for name in _SUM_COLUMNS
            },
            "rare": to_list_array(rare_words, words.owners[is_rare], len(texts)),
        }

    schema = "n_words long, n_known long, base_score double, score double, rare array<string>"
    with_row_ids = documents.select(
        "doc_id",
        monotonically_increasing_id().alias("row"),
        apply_text_udf(look_up_scores, schema).alias("sums"),
    )
    partial_scores = materialize(
        with_row_ids.select("doc_id", "row", "sums.*"), "partial-scores"
    )
    rare_scores = partial_scores.select("row", explode("rare").alias("word")).join(
        word_scores, "word"
    )
    return (
        partial_scores.drop("rare")
        .unionByName(rare_scores.select("row", *_SUM_COLUMNS), allowMissingColumns=True)
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            *(F.sum(c).alias(c) for c in ("n_words", *_SUM_COLUMNS)),
        )
    )
