"""The NumPy routines that run inside tasks, on Arrow batches of bounded size.

They travel with the task, so executors need NumPy and PyArrow but not this package.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

EDGES_PER_CHUNK = 4_000_000
SETS_PER_CHUNK = 20_000
CHARACTERS_PER_CHUNK = 100_000

_ANY_KIND = -1
_FOLDED_WORDS = 4
_NGRAM_BITS = 63 - CHARACTERS_PER_CHUNK.bit_length()


def local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn edges (a, b, rank_a, rank_b) into (node, root), chunk by chunk.

    A node's root is the node of least rank that the edges of the chunk connect it to.
    """
    chunk, edges = [], 0
    for batch in batches:
        chunk.append(batch)
        edges += batch.num_rows
        if edges >= EDGES_PER_CHUNK:
            yield _find_component_roots(pa.Table.from_batches(chunk))
            chunk, edges = [], 0
    if edges:
        yield _find_component_roots(pa.Table.from_batches(chunk))


def similar_within_scopes(
    key: str, percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace scope, kind and tokens by group and members, in rows that are sorted by scope and `key`."""
    for rows in _rebatch_by_scope(batches):
        roots = _find_similarity_roots(
            _TokenSets(rows["scope"], rows["tokens"]), rows["kind"], percent
        )
        grouped = rows.drop_columns(["scope", "kind", "tokens"]).append_column(
            "group", rows[key].take(roots)
        )
        yield grouped.append_column("members", pa.array(np.bincount(roots)[roots]))


def minhash_bands(
    texts: pa.Array, run_length: int, bands: int, band_size: int
) -> pa.Array:
    """For each text of at least `run_length` characters, one hash per band of its MinHash signature."""
    strings = texts.to_pylist()
    multipliers = mixed(np.arange(1, bands * band_size + 1, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)
    signatures = np.empty((bands * band_size, len(strings)), np.uint32)
    for chunk in _iter_text_chunks(strings):
        runs, counts = _hash_shingles(strings[chunk], run_length)
        runs = runs.astype(np.uint32)
        starts = np.cumsum(counts) - counts
        for row, multiplier in enumerate(multipliers):
            signatures[row, chunk] = np.minimum.reduceat(runs * multiplier, starts)
    hashes = np.arange(bands, dtype=np.uint64)[:, None] << np.uint64(32)
    for values in signatures.reshape(band_size, bands, len(strings)):
        hashes = mixed(hashes ^ values)
    offsets = np.arange(len(strings) + 1, dtype=np.int32) * bands
    return pa.ListArray.from_arrays(offsets, hashes.T.ravel().view(np.int64))


def ngram_similarities(left: pa.Array, right: pa.Array, run_length: int) -> pa.Array:
    """For each pair of texts of at least `run_length` characters, the Jaccard similarity of their character runs."""
    sides = left.to_pylist(), right.to_pylist()
    similarities = np.empty(len(left))
    for chunk in _iter_text_chunks(sides[0]):
        a, b = (_encode_row_shingles(side[chunk], run_length) for side in sides)
        either = _sorted_unique(np.concatenate([a, b]))
        in_a, in_b, in_either = (
            np.bincount(runs >> _NGRAM_BITS) for runs in (a, b, either)
        )
        similarities[chunk] = (in_a + in_b - in_either) / in_either
    return pa.array(similarities)


def compute_shingle_masks(texts: pa.Array, run_length: int, words: int) -> pa.Array:
    """For each text, the number of its distinct character runs, and a mask in which each of them flips one bit."""
    strings = texts.to_pylist()
    sizes = np.empty(len(strings), np.int64)
    masks = np.zeros((len(strings), words), np.int64)
    for chunk in _iter_text_chunks(strings):
        runs = _encode_row_shingles(strings[chunk], run_length)
        rows, hashes = np.divmod(runs, 1 << _NGRAM_BITS)
        sizes[chunk] = np.bincount(rows)
        np.bitwise_xor.at(
            masks[chunk], (rows, (hashes >> 6) % words), 1 << (hashes & 63)
        )
    listed = pa.ListArray.from_arrays(
        np.arange(len(strings) + 1, dtype=np.int32) * words, masks.ravel()
    )
    return pa.StructArray.from_arrays([sizes, listed], ["shingles", "mask"])


def promising_pairs(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """The ids (a, b) of different parties, on different sides of a scope, whose similarity may reach `percent`.

    Rows (scope, side, id, party, shingles, shareable, mask) are sorted by scope and side.
    """
    for rows in _rebatch_by_scope(batches):
        found, count = [], 0
        for pairs in _find_candidate_rows(rows, percent):
            found.append(pairs)
            count += pairs.shape[1]
            if count >= SETS_PER_CHUNK:
                yield pa.record_batch(
                    [rows["id"].take(end) for end in np.hstack(found)], names=["a", "b"]
                )
                found, count = [], 0
        if count:
            yield pa.record_batch(
                [rows["id"].take(end) for end in np.hstack(found)], names=["a", "b"]
            )


def _find_candidate_rows(rows: pa.RecordBatch, percent: int) -> Iterator[np.ndarray]:
    """All rows walk through the later sides of their scope at once. Masks folded to a few words are tried first."""
    names = ("scope", "side", "party", "shingles", "shareable")
    scope, side, party, size, shareable = (rows[name].to_numpy() for name in names)
    masks = rows["mask"].flatten().to_numpy().view(np.uint64).reshape(len(rows), -1)
    folded = [
        np.bitwise_xor.reduce(part, axis=1)
        for part in np.array_split(masks, _FOLDED_WORDS, axis=1)
    ]
    sides = np.cumsum(
        np.append(True, (scope[1:] != scope[:-1]) | (side[1:] != side[:-1]))
    )
    row, partner = np.arange(len(rows)), np.searchsorted(sides, sides, side="right")
    end = np.searchsorted(scope, scope, side="right")
    while (is_open := partner < end).any():
        row, partner, end = row[is_open], partner[is_open], end[is_open]
        allowed = (size[row] + size[partner]) * (100 - percent) // (100 + percent)
        near = (
            sum(
                np.bitwise_count(word[row] ^ word[partner]).astype(np.int16)
                for word in folded
            )
            <= allowed
        )
        a, b = row[near], partner[near]
        differing = np.bitwise_count(masks[a] ^ masks[b]).sum(axis=1, dtype=np.int64)
        unshareable = size[a] + size[b] - 2 * np.minimum(shareable[a], shareable[b])
        yield np.stack([a, b])[
            :,
            (np.maximum(differing, unshareable) <= allowed[near])
            & (party[a] != party[b]),
        ]
        partner += 1


def first_of_each_key(
    key: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep, within each batch, one row per value of the integer column `key`."""
    for batch in batches:
        yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])


def _find_component_roots(edges: pa.Table) -> pa.RecordBatch:
    ends = pa.concat_arrays(edges["a"].chunks + edges["b"].chunks).dictionary_encode()
    codes = ends.indices.to_numpy()
    ranks = np.empty(len(ends.dictionary), np.int64)
    ranks[codes] = np.concatenate(
        [edges["rank_a"].to_numpy(), edges["rank_b"].to_numpy()]
    )
    by_rank = np.argsort(ranks)
    a, b = np.split(np.argsort(by_rank)[codes], 2)
    nodes = ends.dictionary.take(by_rank)
    return pa.record_batch(
        [nodes, nodes.take(union_components(np.arange(len(ranks)), a, b))],
        names=["node", "root"],
    )


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Each node's least connected node, once the edges from `a` to `b` are added to what `roots` connects."""
    while (apart := roots[a] != roots[b]).any():
        a, b = roots[a[apart]], roots[b[apart]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(above := roots[roots], roots):
            roots = above
    return roots


def _rebatch_by_scope(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut rows that are sorted by scope into chunks that end where a scope does."""
    waiting = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= SETS_PER_CHUNK:
            rows = pa.concat_batches(waiting)
            scopes = rows["scope"].to_numpy()
            last_scope = np.searchsorted(scopes, scopes[-1])
            waiting = [rows[last_scope:]]
            if last_scope:
                yield rows[:last_scope]
    if waiting:
        yield pa.concat_batches(waiting)


class _TokenSets:
    """The token sets of a chunk as one sorted array of cells, each cell being `row * width + token`.

    Tokens are renumbered from rare to frequent, and in such a way that no two scopes share one.
    """

    def __init__(self, scopes: pa.Array, sets: pa.Array):
        self.sizes = sets.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        self._ends = np.cumsum(self.sizes)
        self._rows = np.repeat(np.arange(len(sets)), self.sizes)
        scope_masks = mixed(scopes.to_numpy().view(np.uint64)).view(np.int64)
        scoped = sets.flatten().to_numpy() ^ scope_masks[self._rows]
        _, tokens, frequency = np.unique(
            scoped, return_inverse=True, return_counts=True
        )
        rarity = np.argsort(np.argsort(frequency, kind="stable"))
        self._width = len(frequency) + 1
        self._cells = np.sort(self._rows * self._width + rarity[tokens])
        self._unshared_tokens = np.count_nonzero(frequency == 1)
        self._masks = np.zeros(len(sets), np.uint64)
        np.bitwise_or.at(
            self._masks, self._rows, np.uint64(1) << (scoped & 63).view(np.uint64)
        )

    def prefix_entries(self, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(token, row, rest), by token, for the tokens that can be the first shared with a similar set.

        `rest` counts the set's tokens from this one on.
        """
        tokens = self._cells % self._width
        rest = self._ends[self._rows] - np.arange(len(tokens))
        in_prefix = np.flatnonzero(
            (rest * 100 >= self.sizes[self._rows] * percent)
            & (tokens >= self._unshared_tokens)
        )
        by_token = in_prefix[np.argsort(tokens[in_prefix], kind="stable")]
        return tokens[by_token], self._rows[by_token], rest[by_token]

    def most_shared(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """A quick upper bound of `shared_tokens`: each bit in which two masks differ proves an unshared token."""
        differing = np.bitwise_count(self._masks[first] ^ self._masks[second])
        return (self.sizes[first] + self.sizes[second] - differing) // 2

    def shared_tokens(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """For each pair of rows, how many tokens both have."""
        sizes = self.sizes[first]
        pairs = np.repeat(np.arange(len(first)), sizes)
        own_cells = self._cells[
            np.arange(len(pairs)) + (self._ends[first] - np.cumsum(sizes))[pairs]
        ]
        sought = own_cells + ((second - first) * self._width)[pairs]
        is_found = (
            self._cells.take(np.searchsorted(self._cells, sought), mode="clip")
            == sought
        )
        return np.bincount(pairs[is_found], minlength=len(first))

    def suffices(
        self, shared: np.ndarray, first: np.ndarray, second: np.ndarray, percent: int
    ) -> np.ndarray:
        """Whether that many shared tokens give each pair of rows a Jaccard similarity of `percent` or more."""
        return (
            shared * (100 + percent)
            >= (self.sizes[first] + self.sizes[second]) * percent
        )


def _find_similarity_roots(
    sets: _TokenSets, kinds: pa.Array, percent: int
) -> np.ndarray:
    """For each set, the first row that a chain of similar sets connects it to.

    All prefix entries walk through the later entries of their token at once. They jump over runs of sets that
    they are connected to already, so a crowd of similar sets takes few steps.
    """
    kind = kinds.dictionary_encode().indices.fill_null(_ANY_KIND).to_numpy()
    token, row, rest = sets.prefix_entries(percent)
    token_end = np.searchsorted(token, token, side="right")
    roots = np.arange(len(kind))
    entry = np.arange(len(token))
    partner = run_end = entry + 1
    while (is_open := partner < token_end[entry]).any():
        entry, partner = entry[is_open], partner[is_open]
        a, b = row[entry], row[partner]
        may_match = (roots[a] != roots[b]) & (
            (kind[a] == kind[b]) | (np.minimum(kind[a], kind[b]) == _ANY_KIND)
        )
        most_shared = np.minimum(
            np.minimum(rest[entry], rest[partner]), sets.most_shared(a, b)
        )
        may_match &= sets.suffices(most_shared, a, b, percent)
        first, second = np.divmod(np.unique((a * len(kind) + b)[may_match]), len(kind))
        is_similar = sets.suffices(
            sets.shared_tokens(first, second), first, second, percent
        )
        if is_similar.any():
            roots = union_components(roots, first[is_similar], second[is_similar])
            ends = np.flatnonzero(np.diff(roots[row], append=-1)) + 1
            run_end = np.repeat(ends, np.diff(ends, prepend=0))
        partner = np.where(roots[a] == roots[b], run_end[partner], partner + 1)
    return roots


def _iter_text_chunks(texts: list[str]) -> Iterator[slice]:
    """Stretches of texts that are short enough for their hashes to stay in the processor's cache."""
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
    firsts = np.flatnonzero(np.diff(ends // CHARACTERS_PER_CHUNK, prepend=-1))
    return map(slice, firsts, [*firsts[1:], len(texts)])


def _hash_shingles(texts: list[str], run_length: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the character runs of one text after another, and how many each text has."""
    characters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    hashes = np.zeros(len(characters) - run_length + 1, np.uint64)
    for shift in range(run_length):
        hashes = (hashes + characters[shift : shift + len(hashes)]) * np.uint64(
            0x9E3779B97F4A7C15
        )
    counts = np.fromiter(map(len, texts), np.int64, len(texts)) - run_length + 1
    within_a_text = np.arange(counts.sum()) + np.repeat(
        np.arange(len(counts)) * (run_length - 1), counts
    )
    return mixed(hashes[within_a_text]), counts


def _encode_row_shingles(texts: list[str], run_length: int) -> np.ndarray:
    """The distinct runs of each text, as its row number followed by `_RUN_BITS` bits of the run's hash."""
    hashes, counts = _hash_shingles(texts, run_length)
    rows = np.repeat(np.arange(len(texts)), counts)
    return _sorted_unique(
        rows << _NGRAM_BITS | (hashes >> np.uint64(64 - _NGRAM_BITS)).view(np.int64)
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """The distinct non-negative values. For hashes this is much faster than `np.unique`."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def mixed(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
