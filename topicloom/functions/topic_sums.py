"""Per-topic aggregation of view counts and title scores for the users in one task. The module is pickled by value."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from topicloom.functions.kernels import coalesce_batches
from topicloom.functions.packets import shuffle_bytes, unshuffle_bytes, pack, unpack

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VIEWERS_PER_BATCH = 128


def _is_within_dense_rank(
    group_ids: np.ndarray, scores: np.ndarray, max_rank: int
) -> np.ndarray:
    """Flag scores whose descending dense rank in their group is at most ``max_rank``. ``group_ids`` must be sorted."""
    starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
    sizes = np.diff(starts, append=len(group_ids))
    remaining = np.where(np.isnan(scores), np.inf, scores)
    for _ in range(max_rank):
        remaining[
            remaining == np.repeat(np.maximum.reduceat(remaining, starts), sizes)
        ] = -np.inf
    return remaining == -np.inf


def _is_within_rank(
    group_ids: np.ndarray, scores: np.ndarray, max_rank: int
) -> np.ndarray:
    """Flag scores whose descending rank in their group is at most ``max_rank``. ``group_ids`` must be sorted."""
    starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
    sizes = np.diff(starts, append=len(group_ids))
    remaining = scores.copy()
    selected = np.zeros(len(group_ids), bool)
    for _ in range(max_rank):
        below_limit = np.add.reduceat(selected, starts) < max_rank
        selected |= remaining == np.repeat(
            np.where(below_limit, np.maximum.reduceat(remaining, starts), np.nan), sizes
        )
        remaining[selected] = -np.inf
    return selected


def rebatch_by_viewer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``user_id`` so that each user's rows are in a single table."""
    buffered = []
    for batch in filter(len, batches):
        user_idx = batch["user_id"].dictionary_encode("encode").indices.to_numpy()
        if last_user_start := int(np.searchsorted(user_idx, user_idx[-1])):
            yield pa.Table.from_batches([*buffered, batch[:last_user_start]])
            buffered = []
        buffered.append(batch[last_user_start:])
    if buffered:
        yield pa.Table.from_batches(buffered)


class _Profiles:
    """One profile row per distinct (user, topic). ``pairs`` must be sorted by user and have a ``topics`` list."""

    def __init__(self, pairs: pa.Table) -> None:
        topic_lists = pairs["topics"].combine_chunks()
        #: The flattened topic entries, and each entry's row index in ``pairs``.
        self.entries = topic_lists.flatten()
        self.pair = topic_lists.value_parent_indices().to_numpy()
        users = pairs["user_id"].combine_chunks().dictionary_encode("encode")
        topics = self.entries.field("topic").dictionary_encode()
        user_idx = users.indices.to_numpy().astype(np.int64)[self.pair]
        group_keys = pa.array(
            user_idx << 32 | topics.indices.to_numpy()
        ).dictionary_encode()
        self.users = users.dictionary
        self.topics = topics.dictionary
        self._row = group_keys.indices.to_numpy()
        #: Each profile row's indices into ``users`` and ``topics``.
        self.owner, self.topic = np.divmod(group_keys.dictionary.to_numpy(), 1 << 32)

    def total(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum ``values`` per profile row, or count the entries if no values are given."""
        return np.bincount(self._row, values).astype(np.float64, copy=False)

    def rows(
        self, kept: np.ndarray, **metrics: np.ndarray | pa.Array
    ) -> pa.RecordBatch:
        keys = {
            "user_id": self.users.take(self.owner[kept]),
            "topic": self.topics.take(self.topic[kept]),
        }
        return pa.record_batch(
            keys
            | {name: pa.array(values).filter(kept) for name, values in metrics.items()}
        )


def _rankings(
    is_tag: np.ndarray, recent_tf: np.ndarray
) -> list[tuple[str, np.ndarray]]:
    """Return the ranking metric and mask of eligible profile rows for each section: recent tags, tags and people."""
    return [("recent_tf", is_tag & (recent_tf > 0)), ("tf", is_tag), ("tf", ~is_tag)]


def leading_frequencies(
    pairs: pa.Table, weights: pa.Table, places: tuple[int, int, int]
) -> pa.RecordBatch:
    """Return ``tf``, ``recent_tf`` and ``titles`` for each user's top topics, including ties at the cutoff.

    ``weights`` maps each tag's ``topic`` to its ``idf``. ``places`` sets rank limits for recent tags, tags and people.
    """
    profiles = _Profiles(pairs)
    pairings = profiles.entries.field("pairings").to_numpy()
    is_recent = pairs["is_recent"].fill_null(False).to_numpy()[profiles.pair]
    counts = {
        "tf": profiles.total(pairings),
        "recent_tf": profiles.total(pairings * is_recent),
    }
    topic_idf = weights["idf"].take(
        pc.index_in(profiles.topics, weights["topic"].combine_chunks())
    )
    is_tag, idf = (
        column.to_numpy()[profiles.topic]
        for column in (topic_idf.is_valid(), topic_idf.fill_null(1.0))
    )

    selected = np.zeros(len(idf), bool)
    for (metric, eligible), max_rank in zip(
        _rankings(is_tag, counts["recent_tf"]), places
    ):
        rows = np.flatnonzero(eligible)
        selected[
            rows[
                _is_within_rank(
                    profiles.owner[rows], counts[metric][rows] * idf[rows], max_rank
                )
            ]
        ] = True
    counts["titles"] = profiles.total()
    return profiles.rows(
        selected, **{name: values.astype(np.int64) for name, values in counts.items()}
    )


def leaders(
    pairs: pa.Table, topics: pa.Table, places: tuple[int, int, int]
) -> pa.RecordBatch:
    """Return each user's top topics by ``section`` and ``rank``, limited by ``places`` and breaking ties by name.

    ``topics`` lists each ``topic`` with its ``kind``, ``name``, ``idf`` and ``is_tag``, and must be sorted by name.
    """
    candidates = leading_frequencies(
        pairs, topics.select(["topic", "idf"]).filter(topics["is_tag"]), places
    )
    topic_idx = pc.index_in(
        candidates["topic"], topics["topic"].combine_chunks()
    ).to_numpy()
    user_idx = candidates["user_id"].dictionary_encode("encode").indices.to_numpy()
    is_tag, idf = (topics[column].to_numpy()[topic_idx] for column in ("is_tag", "idf"))
    ranked_sections = []
    for section, (metric, eligible) in enumerate(
        _rankings(is_tag, candidates["recent_tf"].to_numpy())
    ):
        rows = np.flatnonzero(eligible)
        scores = candidates[metric].to_numpy() * idf
        rows = rows[np.lexsort((topic_idx[rows], -scores[rows], user_idx[rows]))]
        rank = (
            np.arange(len(rows)) - np.searchsorted(user_idx[rows], user_idx[rows]) + 1
        ).astype(np.int32)
        rows = rows[rank <= places[section]]
        rank = rank[rank <= places[section]]
        ranked_sections.append(
            (rows, np.full(len(rows), section, np.int32), rank, scores[rows])
        )
    columns = [np.concatenate(parts) for parts in zip(*ranked_sections)]
    user_order = np.argsort(user_idx[columns[0]], kind="stable")
    rows, section, rank, score = (column[user_order] for column in columns)
    top_rows = candidates.take(rows)
    topic_metadata = topics.take(topic_idx[rows])
    return pa.record_batch(
        {"user_id": top_rows["user_id"], "section": section, "topic": top_rows["topic"]}
        | {
            column: topic_metadata[column].combine_chunks()
            for column in ("kind", "name")
        }
        | {
            "rank": rank,
            "score": score,
            "tf": top_rows["tf"],
            "titles": top_rows["titles"],
        }
    )


def leading_scores(
    pairs: pa.Table, tags: pa.Table, places: tuple[int, int], decimals: int
) -> pa.RecordBatch:
    """Return each user's top topics by dense rank of summed ``score``, plus topics whose scores are all null.

    ``tags`` lists each ``topic`` that is a tag. ``places`` sets rank limits for tags and people.
    """
    profiles = _Profiles(pairs)
    sums = profiles.total(pairs["score"].fill_null(0).to_numpy()[profiles.pair])
    is_null = profiles.total(pairs["score"].is_valid().to_numpy()[profiles.pair]) == 0
    is_tag = pc.is_in(profiles.topics, tags["topic"].combine_chunks()).to_numpy(
        zero_copy_only=False
    )[profiles.topic]
    selected = is_null.copy()
    for eligible, max_rank in zip((is_tag, ~is_tag), places):
        rows = np.flatnonzero(eligible & ~is_null)
        selected[rows] = _is_within_dense_rank(
            profiles.owner[rows], np.rint(sums[rows] * 10**decimals), max_rank
        )
    return profiles.rows(selected, score=pa.array(sums, mask=is_null))


def pages(
    batches: Iterable[pa.RecordBatch], page_size: int
) -> Iterator[pa.RecordBatch]:
    """Pack users' scored ``titles`` into rows of ``title_ids`` and ``lists``, with about ``page_size`` entries each."""
    for page in coalesce_batches(
        batches, page_size, lambda batch: len(batch["titles"].flatten())
    ):
        title_lists = page["titles"].combine_chunks()
        entries = title_lists.flatten()
        sizes = title_lists.value_lengths().fill_null(0)
        titles = entries.field("title_id").dictionary_encode("encode")
        scores = entries.field("score").fill_null(0)
        byte_shuffled = shuffle_bytes(titles.indices.to_numpy()), shuffle_bytes(
            scores.to_numpy().astype(np.float64)
        )
        packed = pack(
            page["user_id"].combine_chunks(), sizes, *byte_shuffled, compression="zstd"
        )
        title_ids = pa.ListArray.from_arrays(
            [0, len(titles.dictionary)], titles.dictionary
        )
        yield pa.record_batch({"title_ids": title_ids, "lists": [packed]})


def compute_top_topic_sums(
    bucket: pa.Table, index: pa.Table, places: Mapping[str, int], decimals: int
) -> pa.Table:
    """Return ``user_id``, ``topic`` and summed ``score`` for each user's top topics by dense rank.

    ``bucket`` contains packed pages. ``index`` maps each ``title_id`` to a list of topics per kind, and
    ``places`` sets the rank limit per kind. Sums are compared after rounding to ``decimals`` digits.
    """
    packed_pages = zip(bucket["title_ids"], bucket["lists"])
    return pa.concat_tables(
        _compute_page_sums(ids.values, packed, index, places, decimals)
        for ids, packed in packed_pages
    )


def _compute_page_sums(
    title_ids: pa.Array,
    packed: pa.Scalar,
    index: pa.Table,
    places: Mapping[str, int],
    decimals: int,
) -> pa.Table:
    users, lengths, title_bytes, score_bytes = unpack(packed)
    index_rows = (
        pc.index_in(title_ids, index["title_id"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    title_idx, score = index_rows[
        unshuffle_bytes(title_bytes, np.int32)
    ], unshuffle_bytes(score_bytes, np.float64)
    user_idx = np.repeat(np.arange(len(users)), lengths)
    user_idx, score, title_idx = (
        column[title_idx >= 0] for column in (user_idx, score, title_idx)
    )
    batch_offsets = np.unique(
        np.searchsorted(
            user_idx, [*range(0, len(users), _VIEWERS_PER_BATCH), len(users)]
        )
    )
    key_type = index[next(iter(places))].type.value_type
    results = [
        pa.schema(
            {"user_id": users.type, "topic": key_type, "score": pa.float64()}
        ).empty_table()
    ]
    for kind, max_rank in places.items():
        encoded = pc.list_flatten(index[kind]).combine_chunks().dictionary_encode()
        codes = encoded.indices.to_numpy()
        topic_counts = pc.list_value_length(index[kind]).to_numpy()
        ends = np.cumsum(topic_counts)
        for batch in (slice(*bounds) for bounds in pairwise(batch_offsets)):
            sizes = topic_counts[title_idx[batch]]
            topic_idx = codes[
                np.repeat(ends[title_idx[batch]] - np.cumsum(sizes), sizes)
                + np.arange(sizes.sum())
            ]
            pairs = pa.array(
                np.repeat(user_idx[batch], sizes) << 32 | topic_idx
            ).dictionary_encode()
            keys = pairs.dictionary.to_numpy()
            sums = np.bincount(pairs.indices, np.repeat(score[batch], sizes))
            selected = _is_within_dense_rank(
                keys >> 32, np.rint(sums * 10**decimals), max_rank
            )
            columns = [
                users.take(keys[selected] >> 32),
                encoded.dictionary.take(keys[selected] & 0xFFFFFFFF),
                sums[selected],
            ]
            results.append(pa.table(columns, schema=results[0].schema))
    return pa.concat_tables(results).combine_chunks()
