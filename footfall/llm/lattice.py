"""SentencePiece segmentation lattice, with path sampling without replacement.

Adding independent Gumbel noise to the log probability of every path and taking the top k
samples k paths without replacement. A best-first search finds them without enumerating
the paths, because the maximum perturbed value in a set of paths is itself a Gumbel
variable, located at the log of the set's total probability. The lattice's backward pass
gives that total exactly, so the search heuristic is exact (Maddison, Tarlow and Minka,
"A* sampling", 2014; Kool, van Hoof and Welling, "Stochastic beams", 2019).
"""

from __future__ import annotations

import heapq
import math
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from footfall.llm import arrays

_WORD_START = "▁"


class Vocabulary:
    """The pieces of a SentencePiece model with byte fallback, and their log probabilities.

    A unigram model's scores are used directly. A BPE model's scores are only ranks, so
    its pieces are assigned probabilities from a Zipf distribution.
    """

    def __init__(self, model: bytes) -> None:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(processor.is_byte(self.byte_ids.tolist())):
            raise ValueError(
                "the model must have byte fallback, or some texts have no encoding"
            )
        self.prefix = (
            b" " if processor.encode("a", out_type=str)[0][0] == _WORD_START else b""
        )

        ids = list(range(len(processor)))
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        self.ordinary = np.flatnonzero(
            ~np.any([check(ids) for check in special_checks], axis=0)
        )
        piece_bytes = np.full(len(ids), b"", object)
        piece_bytes[self.byte_ids] = np.array(
            [bytes([byte]) for byte in range(256)], object
        )
        for piece_id in self.ordinary.tolist():
            piece_bytes[piece_id] = (
                processor.id_to_piece(piece_id).replace(_WORD_START, " ").encode()
            )
        self.spelled = pa.array(piece_bytes, pa.binary())

        scores = np.array(processor.get_score(self.ordinary.tolist()))
        if np.array_equal(scores, scores.round()):
            zipf_weights = 1 / np.arange(1, len(scores) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        self.log_probs = np.full(len(ids), scores.min())
        self.log_probs[self.ordinary] = scores

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode lists of piece ids to bytes. Null and control ids produce no output."""
        piece_ids, list_offsets = arrays.flatten_lists(ids)
        data, offsets = arrays.flatten_binary(self.spelled.take(piece_ids))
        texts = arrays.build_binary_array(data, offsets[list_offsets])
        stripped = pc.binary_replace_slice(texts, 0, len(self.prefix), b"")
        return pc.if_else(pc.starts_with(texts, self.prefix), stripped, texts)


class Trie:
    """Byte trie for matching pieces in a text. Node 0 is both the root and the no-match sentinel."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        pieces = vocabulary.spelled.take(vocabulary.ordinary).to_pylist()
        prefixes = sorted(
            {piece[:length] for piece in pieces for length in range(len(piece) + 1)}
        )
        node_ids = {prefix: index for index, prefix in enumerate(prefixes)}
        self._arcs = np.array(
            [node_ids[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        )
        self._piece = np.full(len(node_ids), -1, np.int32)
        self._piece[[node_ids[piece] for piece in pieces]] = vocabulary.ordinary
        self._is_character = np.zeros(len(vocabulary.spelled), bool)
        self._is_character[vocabulary.ordinary] = [
            len(piece.decode()) == 1 for piece in pieces
        ]
        self._byte_ids = vocabulary.byte_ids
        self._inner_pairs = np.zeros(1 << 16, bool)
        self._inner_pairs[[p[-2] << 8 | p[-1] for p in prefixes if len(p) > 1]] = True
        self._children = None

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the offsets of chunks (usually words) whose boundaries no piece can span."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._inner_pairs[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def matches(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return (positions, piece ids) for matches of up to ``max_lengths`` bytes, shortest first.

        Positions with no single-character match get their byte fallback piece.
        """
        if self._children is None:
            self._children = np.zeros(
                len(self._piece) << 8, np.min_scalar_type(len(self._piece))
            )
            self._children[self._arcs] = np.arange(1, len(self._piece))
        results = []
        needs_fallback = np.ones(len(data), bool)
        positions = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        for length in count(1):
            nodes = self._children[nodes << 8 | data[positions + (length - 1)]].astype(
                np.int64
            )
            piece_ids = self._piece[nodes]
            matched = np.flatnonzero(piece_ids >= 0)
            results.append((positions[matched], piece_ids[matched]))
            needs_fallback[
                positions[matched[self._is_character[piece_ids[matched]]]]
            ] = False
            active = np.flatnonzero((nodes > 0) & (max_lengths[positions] > length))
            positions = positions[active]
            nodes = nodes[active]
            if not len(positions):
                return [
                    (
                        np.flatnonzero(needs_fallback),
                        self._byte_ids[data[needs_fallback]],
                    ),
                    *results,
                ]


class Lattice:
    """All segmentations of a batch of texts, weighted by the product of their piece probabilities.

    The texts are concatenated into one byte buffer, and a *position* is an index into it.
    Identical chunks share nodes. Each edge is a piece starting at a node, and stores its
    transition probability from that node.
    """

    def __init__(
        self, texts: pa.Array, vocabulary: Vocabulary, trie: Trie, alpha: float
    ) -> None:
        data, self.offsets = arrays.flatten_binary(texts)
        self._cuts = trie.cuts(data, self.offsets)
        chunks = arrays.build_binary_array(data, self._cuts).dictionary_encode()
        chunk_data, offsets = arrays.flatten_binary(chunks.dictionary)
        self._node_shift = offsets[chunks.indices.to_numpy()] - self._cuts[:-1]

        max_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            len(chunk_data)
        )
        matches = trie.matches(chunk_data, max_lengths)
        out_degree = np.bincount(
            np.concatenate([nodes for nodes, _ in matches]), minlength=len(chunk_data)
        )
        self._first_edge = arrays.lengths_to_offsets(out_degree)
        self.piece = np.empty(self._first_edge[-1], np.int32)
        next_slot = self._first_edge[:-1].copy()
        for nodes, piece_ids in reversed(matches):
            self.piece[next_slot[nodes]] = piece_ids
            next_slot[nodes] += 1
        self._size = pc.binary_length(vocabulary.spelled).to_numpy()[self.piece]
        self.log_chance = self._normalized(
            alpha * vocabulary.log_probs[self.piece], offsets
        )
        self._chance = np.exp(self.log_chance)
        with np.errstate(divide="ignore"):
            self.log_other_chance = np.log(-np.expm1(np.minimum(self.log_chance, 0)))

    def _normalized(self, scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Convert edge scores to log transition probabilities with a backward pass per chunk."""
        log_backward = np.zeros(offsets[-1] + 1)
        ends, lengths = offsets[1:], np.diff(offsets)
        for distance in range(1, lengths.max(initial=0) + 1):
            long_enough = lengths >= distance
            ends = ends[long_enough]
            lengths = lengths[long_enough]
            nodes = ends - distance
            node_idx, edges = arrays.expand_ranges(
                self._first_edge[nodes], self._first_edge[nodes + 1]
            )
            sizes = self._size[edges]
            path_scores = scores[edges] + log_backward[nodes[node_idx] + sizes] * (
                sizes < distance
            )
            max_scores = np.full(len(nodes), -np.inf)
            np.maximum.at(max_scores, node_idx, path_scores)
            path_scores -= max_scores[node_idx]
            log_norm = np.log(np.bincount(node_idx, np.exp(path_scores)))
            log_backward[nodes] = max_scores + log_norm
            scores[edges] = path_scores - log_norm[node_idx]
        return scores

    def other_edges(self, position: int, excluded: tuple[int, ...]) -> list[int]:
        """Return the outgoing edges at ``position`` that are not in ``excluded``."""
        node = (
            position + self._node_shift[self._cuts.searchsorted(position, "right") - 1]
        )
        edges = range(self._first_edge[node], self._first_edge[node + 1])
        return [edge for edge in edges if edge not in excluded]

    def after(self, position: int, edge: int) -> int:
        """Return the position reached by following ``edge``."""
        return position + int(self._size[edge])

    def walk(self, starts: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Sample a path from each text's start position to its end, vectorized across chunks.

        Returns the position, the edge and a Gumbel variable for each step. The results
        depend only on the text's own seed and bytes.
        """
        first_chunks = self._cuts.searchsorted(starts, "right") - 1
        text_idx, chunk_idx = arrays.expand_ranges(
            first_chunks, self._cuts.searchsorted(self.offsets[1:])
        )
        cursor = np.maximum(self._cuts[chunk_idx], starts[text_idx])
        seed_base = seeds - self.offsets[:-1].view(np.uint64)
        shift = self._node_shift[chunk_idx]
        end = self._cuts[chunk_idx + 1]
        seed_base = seed_base[text_idx]
        sampled_edges = np.full(self.offsets[-1], -1, np.int32)
        noise = np.empty(self.offsets[-1], np.uint32)
        while len(cursor):
            random_bits = arrays.mix64(seed_base + cursor.view(np.uint64)).view(
                np.uint32
            )
            edges = self._choose(cursor + shift, random_bits[::2] / 2**32)
            sampled_edges[cursor], noise[cursor] = edges, random_bits[1::2]
            cursor = cursor + self._size[edges]
            active = np.flatnonzero(cursor < end)
            cursor = cursor[active]
            shift = shift[active]
            end = end[active]
            seed_base = seed_base[active]
        positions = np.flatnonzero(sampled_edges >= 0)
        return (
            positions,
            sampled_edges[positions],
            -np.log(-np.log((noise[positions] + 0.5) / 2**32)),
        )

    def _choose(self, nodes: np.ndarray, uniforms: np.ndarray) -> np.ndarray:
        edges = self._first_edge[nodes]
        uniforms -= self._chance[edges]
        pending = np.flatnonzero(uniforms >= 0)
        while len(pending):
            pending = pending[edges[pending] + 1 < self._first_edge[nodes[pending] + 1]]
            edges[pending] += 1
            uniforms[pending] -= self._chance[edges[pending]]
            pending = pending[uniforms[pending] >= 0]
        return edges


class _SearchNode(NamedTuple):
    """The set of paths that start with ``prefix`` and whose next edge is not in ``excluded``."""

    priority: float
    """Negated maximum perturbed log probability of these paths."""
    serial: int
    prefix: np.ndarray
    log_prefix: float
    place: int
    excluded: tuple[int, ...]


class SampledPath(NamedTuple):
    """A sampled segmentation of a single text."""

    text: int
    rank: int
    ids: np.ndarray
    log_prob: float
    log_inclusion: float


class _BestFirstSearch:
    """Best-first search over the lattice paths of a single text."""

    def __init__(
        self, lattice: Lattice, text: int, uniforms: list[float], num_samples: int
    ) -> None:
        self._lattice = lattice
        self._text = text
        self._wanted = num_samples
        self._uniforms, self._serials = uniforms, count(1)
        empty_prefix = np.empty(0, np.int32)
        start = int(lattice.offsets[text])
        self._agenda = [_SearchNode(-self._gumbel(), 0, empty_prefix, 0.0, start, ())]
        self._paths: list[tuple[np.ndarray, float]] = []
        self._opened: tuple[float, np.ndarray, float] | None = None

    def _gumbel(self) -> float:
        return -math.log(-math.log(self._uniforms.pop()))

    def _push(self, perturbed: float, *node_fields) -> None:
        """Enqueue a child of the current node, truncating its Gumbel variable at the parent's."""
        priority = np.logaddexp(self._opened[0], -perturbed)
        heapq.heappush(
            self._agenda, _SearchNode(priority, next(self._serials), *node_fields)
        )

    def open_best(self) -> int:
        """Pop and expand the best search node, and return the position to resume sampling from."""
        self._opened = None
        if not self._agenda:
            return self._lattice.offsets[self._text + 1]
        priority, _, prefix, log_prefix, position, excluded = heapq.heappop(
            self._agenda
        )
        self._opened = priority, prefix, log_prefix
        if not excluded:
            return position
        edges = self._lattice.other_edges(position, excluded)
        log_probs = self._lattice.log_chance[edges].tolist()
        log_cdf = np.logaddexp.accumulate(log_probs)
        chosen = log_cdf.searchsorted(log_cdf[-1] + math.log(self._uniforms.pop()))
        edge = edges[chosen]
        log_prob = log_probs.pop(chosen)
        if log_probs:
            perturbed = log_prefix + np.logaddexp.reduce(log_probs) + self._gumbel()
            self._push(perturbed, prefix, log_prefix, position, (*excluded, edge))
        self._opened = (
            priority,
            np.append(prefix, np.int32(edge)),
            log_prefix + log_prob,
        )
        return self._lattice.after(position, edge)

    def close(
        self, positions: np.ndarray, edges: np.ndarray, gumbels: np.ndarray
    ) -> None:
        """Complete the current node's best path and enqueue the deviations from its new steps."""
        if self._opened is None:
            return
        _, prefix, log_prefix = self._opened
        path = np.concatenate([prefix, edges])
        log_probs = np.concatenate(
            [[log_prefix], self._lattice.log_chance[edges]]
        ).cumsum()
        self._paths.append((path, log_probs[-1]))
        perturbed = log_probs[:-1] + self._lattice.log_other_chance[edges] + gumbels
        # Enqueue only as many nodes as can still be expanded, plus one for the threshold.
        for _ in range(min(self._wanted - len(self._paths) + 1, len(edges))):
            step = perturbed.argmax()
            if perturbed[step] == -math.inf:
                break
            shared_prefix = path[: len(prefix) + step]
            self._push(
                perturbed[step],
                shared_prefix,
                log_probs[step],
                int(positions[step]),
                (int(edges[step]),),
            )
            perturbed[step] = -math.inf

    def samples(self) -> list[SampledPath]:
        """Return the sampled paths with their log inclusion probabilities.

        The inclusion threshold is the perturbed log probability of the best unsampled path.
        """
        threshold = -self._agenda[0].priority if self._agenda else -math.inf
        return [
            SampledPath(
                self._text,
                rank,
                self._lattice.piece[path],
                logp,
                _gumbel_log_survival(logp - threshold),
            )
            for rank, (path, logp) in enumerate(self._paths, 1)
        ]


def _gumbel_log_survival(margin: float) -> float:
    """Compute ``log(1 - exp(-exp(margin)))`` in a numerically stable way."""
    return margin if margin < -40 else math.log(-math.expm1(-math.exp(min(margin, 40))))


def sample_paths(
    lattice: Lattice, seeds: np.ndarray, num_samples: int
) -> list[SampledPath]:
    """Sample up to ``num_samples`` distinct paths per text.

    The searches run in lockstep so that their lattice walks can be batched.
    """
    streams = arrays.mix64(
        seeds[:, None] ^ arrays.mix64(np.arange(3 * num_samples, dtype="u8"))
    )
    uniforms = ((streams[:, num_samples:] >> np.uint64(12)) + 0.5) / 2**52
    searches = [
        _BestFirstSearch(lattice, i, row, num_samples)
        for i, row in enumerate(uniforms.tolist())
    ]
    for sample_idx in range(num_samples):
        starts = np.array([search.open_best() for search in searches])
        steps = lattice.walk(starts, streams[:, sample_idx])
        bounds = steps[0].searchsorted(lattice.offsets).tolist()
        for search, start, stop in zip(searches, bounds, bounds[1:]):
            search.close(*(column[start:stop] for column in steps))
    return [sample for search in searches for sample in search.samples()]
