"""Training and document scoring for an unpruned word n-gram language model stored in sharded Elias-Fano tries.

Smoothing is interpolated absolute discounting over add-0.1 unigram frequencies:

    P(word | context) = discounted(context, word) + backoff(context) * P(word | context without its first word)

Each n-gram length has its own tries, sharded by context, with both terms quantised to a byte. Very frequent
contexts are salted by next word across several shards. The model grows with the corpus and is never broadcast:
document blocks send their distinct n-grams to tasks that memory-map one shard file at a time. The blocks are
bucketed, so joining them with the lookup replies shuffles only the replies.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass, replace
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
)

from tillscope.functions.columns import sum_or_zero
from tillscope.llm import lm_blocks
from tillscope.llm.elias_fano import Trie
from tillscope.llm.lm_blocks import (
    MESSAGE_SCHEMA,
    Block,
    build_shard_messages,
    iter_rows,
    unpack_all,
)
from tillscope.llm.packed_arrays import mmap_arrays, pack, unpack, write_arrays
from tillscope.llm.workers import run_starts, slice_by_bytes
from tillscope.plans.combine import union_by_name
from tillscope.sources import filesystem, versions
from tillscope.sources.scratch import materialize, staged, staged_in_buckets

SHARD_TOKENS = 1_500_000
_ADDED_COUNT = 0.1
_REQUEST_BYTES_AT_ONCE = 2 << 20
_SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"

# A probability p is quantised as round(_SCALE * sqrt(-ln p)), which is most precise near 1. The last code means 0.
_SCALE = 42
_NEVER = 255
_PROBABILITIES = np.append(np.exp(-((np.arange(_NEVER) / _SCALE) ** 2)), 0.0)


@dataclass(frozen=True)
class NgramModel:
    """Model metadata: file location, layout, training token count (``tokens``) and vocabulary size (``words``)."""

    folder: str
    order: int
    discount: float
    shard_tokens: int
    tokens: int
    words: int = 0

    @property
    def shards(self) -> int:
        return max(-(-self.tokens // self.shard_tokens), 1)

    def file(self, length: int, shard: int) -> str:
        """Return the path of a shard's file for one n-gram length. Length 1 holds its vocabulary partition."""
        return f"{self.folder}/{length}-grams-{shard:07d}.arrow"


def train_model(
    docs: DataFrame,
    model_path: str,
    order: int = 3,
    discount: float = 0.9,
    shard_tokens: int = SHARD_TOKENS,
    on_scores: Callable[[DataFrame], object] | None = None,
) -> NgramModel:
    """Count all n-grams in the corpus and publish the model as a new version under ``model_path``.

    Tokens are ASCII-lowercased words plus one end token per text; a null or blank text has only the end token.
    Rows are not deduplicated. If the input is empty, every probability is 1. Executors must be able to access
    ``model_path`` through pyarrow.

    If given, ``on_scores`` is called with the result that `score_documents` would return for ``docs``. Each new trie
    is then queried with the n-grams it was built from, which avoids a second shuffle.
    """
    spark = docs.sparkSession

    def write_model(folder: str) -> None:
        hadoop_fs, path = filesystem.resolve_hadoop_path(spark, folder)
        hadoop_fs.mkdirs(path)
        with lm_blocks.block_settings(spark), ExitStack() as tables:
            with staged_in_buckets(lm_blocks.tokenise(docs), "block") as blocks:
                n_tokens = blocks.agg(sum_or_zero("n_tokens")).first()[0]
                model = NgramModel(
                    _qualified_uri(spark, folder),
                    order,
                    discount,
                    shard_tokens,
                    n_tokens,
                )
                with staged(_build_vocabulary(blocks, model), spark) as replies:
                    model = replace(model, words=replies.agg(F.sum("words")).first()[0])
                    blocks = _join_vocabulary_replies(blocks, replies, tables)
            build_tries = partial(
                _build_tries, blocks, model, tables=tables, answer=on_scores is not None
            )
            replies_by_length = {
                length: build_tries(length) for length in range(order, 1, -1)
            }
            if on_scores is not None:
                on_scores(_compute_scores(blocks, replies_by_length, model))
        filesystem.create_text_atomically(
            spark, f"{folder}/model.json", json.dumps(asdict(model))
        )

    versions.publish(spark, model_path, write_model)
    return load_model(spark, model_path)


def load_model(spark: SparkSession, model_path: str) -> NgramModel:
    """Load the latest model version published under ``model_path``."""
    folder = versions.get_current_version_path(spark, model_path)
    fields = json.loads(filesystem.read_text(spark, f"{folder}/model.json"))
    return NgramModel(**fields | {"folder": _qualified_uri(spark, folder)})


def score_documents(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Compute the log10 probability of each row's full text, including rows with null or duplicate ids.

    The result has ``doc_id``; ``n_tokens``, including the end token; ``n_known``, the in-vocabulary token count;
    ``base_score``, from exact unigram frequencies only; and ``score``, from the full model. Texts are never split,
    so a task needs memory of roughly 30 times the size of the longest text.
    """
    spark = docs.sparkSession
    with lm_blocks.block_settings(spark), ExitStack() as tables:
        with staged_in_buckets(lm_blocks.tokenise(docs), "block") as blocks:
            words = blocks.select("block", "hashes")
            requests = words.mapInArrow(
                partial(_route_words, model=model, counted=False), MESSAGE_SCHEMA
            )
            with staged(_ask(requests, model, 1), spark) as replies:
                blocks = _join_vocabulary_replies(blocks, replies, tables)
        replies_by_length = {}
        # Process one n-gram length at a time, so that only one length's requests are on disk.
        for length in range(model.order, 1, -1):
            requests = blocks.mapInArrow(
                partial(_route_ngrams, model=model, length=length, counted=False),
                MESSAGE_SCHEMA,
            )
            replies_by_length[length] = tables.enter_context(
                staged(_ask(requests, model, length), spark)
            )
        return _compute_scores(blocks, replies_by_length, model)


def _qualified_uri(spark: SparkSession, folder: str) -> str:
    hadoop_fs, path = filesystem.resolve_hadoop_path(spark, folder)
    return hadoop_fs.makeQualified(path).toUri().toASCIIString()


def _quantise(probabilities: np.ndarray) -> np.ndarray:
    codes = np.rint(
        _SCALE * np.sqrt(-np.log(np.clip(probabilities, _PROBABILITIES[_NEVER - 1], 1)))
    )
    return np.where(probabilities > 0, codes, _NEVER).astype(np.uint8)


def _route_words(
    batches: Iterator[pa.RecordBatch], model: NgramModel, counted: bool
) -> Iterator[pa.RecordBatch]:
    for row in iter_rows(batches):
        hashes = unpack(row["hashes"])
        matrix = (
            np.vstack([hashes, np.bincount(unpack(row["codes"])[0])])
            if counted
            else hashes
        )
        yield build_shard_messages(
            row["block"], lm_blocks.word_shards(hashes[0], model.shards), matrix
        )


def _route_ngrams(
    batches: Iterator[pa.RecordBatch], model: NgramModel, length: int, counted: bool
) -> Iterator[pa.RecordBatch]:
    for row in iter_rows(batches):
        ngrams, shards, inverse = Block(row).route(
            length, model.shards, model.shard_tokens
        )
        yield build_shard_messages(
            row["block"],
            shards,
            np.vstack([ngrams, np.bincount(inverse)]) if counted else ngrams,
        )


def _pad_shards(requests: DataFrame, model: NgramModel, length: int) -> DataFrame:
    """Add an all-zero placeholder n-gram with a count of 0, so that a file is written for every shard."""
    placeholder = lit(pack(np.zeros((length + 1, 1), np.int64))).alias("payload")
    shards = requests.sparkSession.range(model.shards, numPartitions=1)
    return union_by_name(
        [requests, shards.select(col("id").alias("shard"), placeholder)]
    )


def _build_vocabulary(blocks: DataFrame, model: NgramModel) -> DataFrame:
    """Write each word's hash, id and count, and return the same replies as `_ask`. Frequent words get small ids.

    Each shard also emits one reply with a null block, whose ``words`` column holds the shard's vocabulary size.
    """

    def write_shard(messages: pa.Table) -> int:
        shard, (hashes, counts) = messages["shard"][0].as_py(), unpack_all(
            messages["payload"].to_pylist()
        )
        hashes, inverse = np.unique(hashes, return_inverse=True)
        counts = np.bincount(inverse, counts).astype(np.int64)
        ids = np.empty_like(counts)
        ids[np.argsort(-counts, kind="stable")] = (
            1 + shard + model.shards * np.arange(len(counts))
        )
        downcast = [
            values.astype(np.min_scalar_type(values.max())) for values in (ids, counts)
        ]
        write_arrays(model.file(1, shard), [hashes, *downcast])
        return np.count_nonzero(counts)

    def write_and_query_shard(messages: pa.Table) -> pa.Table:
        n_words = write_shard(messages)
        replies = pa.Table.from_batches(_serve_lookups(messages.to_batches(), model, 1))
        return replies.append_column(
            "words", pa.array(np.where(replies["block"].is_null(), n_words, 0))
        )

    requests = _pad_shards(
        blocks.mapInArrow(
            partial(_route_words, model=model, counted=True), MESSAGE_SCHEMA
        ),
        model,
        1,
    )
    return requests.groupBy("shard").applyInArrow(
        write_and_query_shard, f"{MESSAGE_SCHEMA}, words long"
    )


def _aggregate_split_contexts(
    blocks: DataFrame, model: NgramModel, length: int
) -> DataFrame:
    """Compute global counts for each salted ``context`` and replicate them to every ``shard`` it spans.

    ``total`` is the context's occurrence count and ``followers`` is its number of distinct next words.
    """

    def count_salted_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in map(Block, iter_rows(batches)):
            count_salts = partial(
                block.lanes, shards=model.shards, shard_tokens=model.shard_tokens
            )
            ngrams = block.grams(length)
            ngrams, inverse = lm_blocks.distinct_ngrams(
                ngrams[:, count_salts(ngrams) > 1]
            )
            ids = block.ids[ngrams].astype(np.int64)
            contexts = pa.ListArray.from_arrays(
                np.arange(ids.shape[1] + 1) * (length - 1), ids[:-1].T.ravel()
            )
            columns = [
                contexts,
                lm_blocks.spread(ids[:-1]),
                np.int64(count_salts(ngrams)),
                ids[-1],
                np.bincount(inverse),
            ]
            yield pa.record_batch(
                columns, ["context", "home", "lanes", "word", "count"]
            )

    return (
        blocks.mapInArrow(
            count_salted_ngrams,
            "context array<long>, home long, lanes long, word long, count long",
        )
        .groupBy("context", "home", "lanes")
        .agg(F.sum("count").alias("total"), count_distinct("word").alias("followers"))
        .withColumn("lane", explode(sequence(lit(0), col("lanes") - 1)))
        .select(
            ((col("home") + col("lane")) % model.shards).alias("shard"),
            "context",
            "total",
            "followers",
        )
    )


def _build_tries(
    blocks: DataFrame, model: NgramModel, length: int, tables: ExitStack, answer: bool
) -> DataFrame:
    """Build and write the tries for one n-gram length.

    Return the same replies as `_ask` if ``answer`` is set, or an empty DataFrame otherwise. The result stays
    staged until ``tables`` is closed.
    """

    def write_shard(messages: pa.Table, salted: pa.Table) -> None:
        # Give each salted context a node in all of its shards by adding an unknown next word with a count of 0.
        placeholders = np.zeros((length + 1, len(salted)), np.int64)
        placeholders[:-2] = (
            salted["context"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, length - 1)
            .T
        )
        matrix = unpack_all([pack(placeholders), *messages["payload"].to_pylist()])
        sequences, (*_, contexts, ngrams) = Trie.encode(matrix[:-1])
        counts = np.bincount(ngrams, matrix[-1])
        context_indices = np.empty(len(counts), np.int64)
        context_indices[ngrams] = contexts
        totals = np.bincount(context_indices, counts)
        followers = np.bincount(context_indices, counts > 0)
        totals[contexts[: len(salted)]], followers[contexts[: len(salted)]] = (
            salted["total"],
            salted["followers"],
        )
        discounted = (counts - model.discount) / np.maximum(totals, 1)[context_indices]
        backoff = np.where(
            totals > 0, model.discount * followers / np.maximum(totals, 1), 1.0
        )
        shard = messages["shard"][0].as_py()
        write_arrays(
            model.file(length, shard),
            [_quantise(discounted), _quantise(backoff), *sequences],
        )

    def write_and_query_shard(messages: pa.Table, salted: pa.Table) -> pa.Table:
        write_shard(messages, salted)
        return (
            pa.Table.from_batches(_serve_lookups(messages.to_batches(), model, length))
            if answer
            else messages[:0]
        )

    requests = blocks.mapInArrow(
        partial(_route_ngrams, model=model, length=length, counted=True), MESSAGE_SCHEMA
    )
    with staged(
        _aggregate_split_contexts(blocks, model, length), blocks.sparkSession
    ) as salted_contexts:
        shards = (
            _pad_shards(requests, model, length)
            .groupBy("shard")
            .cogroup(salted_contexts.groupBy("shard"))
        )
        return tables.enter_context(
            staged(
                shards.applyInArrow(write_and_query_shard, MESSAGE_SCHEMA),
                blocks.sparkSession,
            )
        )


def _look_up_words(shard: Sequence[np.ndarray], wanted: np.ndarray) -> np.ndarray:
    hashes, ids, counts = shard
    indices = np.minimum(np.searchsorted(hashes, wanted[0]), len(hashes) - 1)
    return np.stack([ids[indices], counts[indices]]) * (hashes[indices] == wanted[0])


def _look_up_ngrams(shard: Sequence[np.ndarray], wanted: np.ndarray) -> np.ndarray:
    discounted, backoff, *sequences = shard
    *_, contexts, ngrams = Trie(sequences).find(wanted)
    return np.stack(
        [
            np.where(ngrams >= 0, discounted[ngrams], _NEVER),
            np.where(contexts >= 0, backoff[contexts], 0),
        ]
    )


def _ask(requests: DataFrame, model: NgramModel, length: int) -> DataFrame:
    """Return one reply per lookup request. Any task can read any shard, so hot shards are rebalanced across tasks."""
    by_shard = requests.hint("rebalance", "shard").sortWithinPartitions("shard")
    return by_shard.mapInArrow(
        partial(_serve_lookups, model=model, length=length), MESSAGE_SCHEMA
    )


def _serve_lookups(
    batches: Iterable[pa.RecordBatch], model: NgramModel, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield lookup replies. Requests are sorted by shard, so a task opens each file once and caches only one."""
    open_shard = lru_cache(1)(lambda shard: mmap_arrays(model.file(length, shard)))
    look_up = _look_up_words if length == 1 else _look_up_ngrams

    def build_replies(requests: pa.RecordBatch) -> pa.RecordBatch:
        # Drop the extra row of counts that training messages carry.
        keys = [unpack(payload)[:length] for payload in requests["payload"].to_pylist()]
        results = look_up(open_shard(requests["shard"][0].as_py()), np.hstack(keys))
        parts = np.hsplit(
            results,
            np.cumsum([matrix.shape[1] for matrix in keys[:-1]], dtype=np.int64),
        )
        return requests.drop_columns("payload").append_column(
            "payload", pa.array([pack(part) for part in parts])
        )

    for batch in batches:
        offsets = np.cumsum(
            [
                len(part)
                for part in slice_by_bytes(batch["payload"], _REQUEST_BYTES_AT_ONCE)
            ]
        )
        offsets = np.union1d(
            offsets, np.flatnonzero(run_starts(batch["shard"].to_numpy()))
        )
        yield from (
            build_replies(batch[start:end]) for start, end in zip(offsets, offsets[1:])
        )


def _group_replies_by_block(replies: DataFrame, name: str) -> DataFrame:
    in_shard_order = sort_array(collect_list(struct("shard", "payload")))
    return replies.groupBy("block").agg(in_shard_order["payload"].alias(name))


def _join_vocabulary_replies(
    blocks: DataFrame, replies: DataFrame, tables: ExitStack
) -> DataFrame:
    """Replace each block's hashes with its vocabulary replies. The result stays staged until ``tables`` is closed."""
    joined = blocks.drop("hashes").join(
        _group_replies_by_block(replies, "words"), "block"
    )
    return tables.enter_context(staged_in_buckets(joined, "block"))


def _compute_scores(
    blocks: DataFrame, replies_by_length: Mapping[int, DataFrame], model: NgramModel
) -> DataFrame:
    """Join the blocks with the replies for each n-gram length and materialize the document scores."""
    for length, replies in replies_by_length.items():
        blocks = blocks.join(
            _group_replies_by_block(replies, f"replies_{length}"), "block"
        )
    return materialize(
        blocks.mapInArrow(partial(_score_batches, model=model), _SCORES), "scores"
    )


def _score_batches(
    batches: Iterator[pa.RecordBatch], model: NgramModel
) -> Iterator[pa.RecordBatch]:
    return (_score_block(row, model) for row in iter_rows(batches))


def _score_block(row: dict, model: NgramModel) -> pa.RecordBatch:
    block = Block(row)
    sum_per_text = partial(np.add.reduceat, indices=block.text_starts)
    probabilities = (
        (block.counts + _ADDED_COUNT)
        / (model.tokens + _ADDED_COUNT * (model.words + 1))
    )[block.tokens]
    base_scores = sum_per_text(np.log10(probabilities))
    for length in range(2, model.order + 1):
        shards, inverse = block.route(length, model.shards, model.shard_tokens)[1:]
        discounted, backoff = lm_blocks.restore_request_order(
            row[f"replies_{length}"], shards
        ).take(inverse, axis=1)
        probabilities *= _PROBABILITIES[backoff]
        probabilities += _PROBABILITIES[discounted]
    return pa.record_batch(
        {
            "doc_id": pa.array(row["doc_ids"], pa.int64()),
            "n_tokens": np.diff(block.text_starts, append=len(block.tokens)),
            "n_known": sum_per_text((block.counts > 0)[block.tokens], dtype=np.int64),
            "base_score": base_scores,
            "score": sum_per_text(np.log10(np.minimum(probabilities, 1))),
        }
    )
