"""Block codec for token files, based on an adaptive, context-mixing range coder.

A block's ids are split into lanes of 512. Each lane has its own arithmetic coder, and all lanes
share one model, which is reset for every block and updated after each step. This lets numpy
vectorize across lanes, coding one id per lane at each step.

Layout, little-endian: the magic `PRC1`; the alphabet size, the number of ids and their CRC-32 as
uint32; each lane's code word count as uint16; the code words as uint32; and a CRC-32 of all
preceding bytes.
"""

import struct
import zlib

import numpy as np

from postpulse.llm.packed import counts_to_bounds, concat_ranges

_MAGIC = b"PRC1"
_HEADER_FORMAT = "<4sIII"
_IDS_PER_LANE = 512

_ID_BITS = 19
_ORDER2_BITS = 18
# A probability is an 8-bit mixing weight times a 20-bit frequency.
_WEIGHT_BITS, _FREQUENCY_BITS = 8, 20
_PROBABILITY_BITS = _WEIGHT_BITS + _FREQUENCY_BITS
# Limits on a coder's range. The 64th bit of its lower bound is reserved for a carry.
_LEAST_RANGE, _FULL_RANGE = 1 << 31, 1 << 63


class CorruptBlockError(ValueError):
    """Raised when a block is corrupt or has an unrecognized format."""


def encode_block(ids: np.ndarray, alphabet_size: int) -> bytes:
    """Compress ids from 0 to `alphabet_size - 1` into an independently decodable block."""
    if not 0 < alphabet_size <= 1 << _ID_BITS:
        raise ValueError(f"the alphabet must have 1 to {1 << _ID_BITS} ids")
    if ids.min(initial=0) < 0 or ids.max(initial=0) >= alphabet_size:
        raise ValueError("an id lies outside the alphabet")
    lanes, steps = _compute_lane_shape(len(ids))
    padded = np.pad(ids.astype(np.int32), (0, lanes * steps - len(ids)))
    model = _Model(alphabet_size, lanes)
    encoder = _Encoder(lanes, steps)
    for step_ids in padded.reshape(lanes, steps).T.copy():
        encoder.narrow(*model.interval(step_ids))
        model.learn(step_ids)
    words, counts = encoder.finish()
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, alphabet_size, len(ids), zlib.crc32(ids.astype("<u4"))
    )
    body = header + counts.astype("<u2").tobytes() + words.astype("<u4").tobytes()
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into uint32 ids. Raises `CorruptBlockError` if either checksum fails."""
    body = block[:-4]
    checksum = int.from_bytes(block[-4:], "little")
    if not body.startswith(_MAGIC) or zlib.crc32(body) != checksum:
        raise CorruptBlockError("the block's bytes fail their checksum")
    _, alphabet_size, n_ids, ids_checksum = struct.unpack_from(_HEADER_FORMAT, body)
    lanes, steps = _compute_lane_shape(n_ids)
    counts = np.frombuffer(body, "<u2", lanes, struct.calcsize(_HEADER_FORMAT))
    words = np.frombuffer(
        body, "<u4", offset=struct.calcsize(_HEADER_FORMAT) + counts.nbytes
    )
    model = _Model(alphabet_size, lanes)
    decoder = _Decoder(words, counts)
    decoded = np.empty((steps, lanes), np.int32)
    for step_ids in decoded:
        step_ids[:] = model.id_at(decoder.target())
        decoder.narrow(*model.interval(step_ids))
        model.learn(step_ids)
    ids = decoded.T.astype("<u4", order="C").ravel()[:n_ids]
    if zlib.crc32(ids) != ids_checksum:
        raise CorruptBlockError("the decoded ids fail their checksum")
    return ids


def _compute_lane_shape(n_ids: int) -> tuple[int, int]:
    lanes = max(1, -(-n_ids // _IDS_PER_LANE))
    return lanes, -(-n_ids // lanes)


class _Predictor:
    """Maps each context to a predicted next id and a confidence from 0 (unseen) to 7."""

    def __init__(self, n_contexts: int):
        self._table = np.zeros(n_contexts, np.int64)

    def look_up(self, contexts: np.ndarray) -> None:
        self._contexts = contexts.astype(np.intp)
        entries = self._table.take(self._contexts).astype(np.int32)
        self.guess, self.confidence = entries >> 3, entries & 7

    def learn(self, ids: np.ndarray, sequence_numbers: np.ndarray) -> np.ndarray:
        """Update confidences, replace low-confidence mispredictions, and return the hit mask."""
        hit = ids == self.guess
        is_confident = self.confidence > 1
        confidence = np.maximum(self.confidence - 1 + 2 * hit.view(np.int8), 1)
        entries = (ids + (self.guess - ids) * is_confident) << 3 | np.minimum(
            confidence, 7
        )
        # When lanes share a context, keep the update with the highest sequence number.
        np.maximum.at(self._table, self._contexts, sequence_numbers | entries)
        return hit


class _Model:
    """A linear mixture of three predictions of each lane's next id.

    Order 0 uses the id frequencies seen so far. Orders 1 and 2 each predict a single id from the
    previous one or two. Their weights are their hit rates in the same mixing context, defined by
    the two confidences and whether the predictions agree.
    """

    def __init__(self, alphabet_size: int, lanes: int):
        self._id_counts = np.zeros(alphabet_size, np.int64)
        # Outcome counts per mixing context: no hit, order 1 only, order 2 only, both.
        self._outcomes = np.tile([2, 0, 0, 0], (128, 1))
        self._recent: list[tuple[np.ndarray, np.ndarray]] = []
        self._order1 = _Predictor(alphabet_size)
        self._order2 = _Predictor(1 << _ORDER2_BITS)
        self._stamps = np.arange(lanes, dtype=np.int64) << 32
        self._last = np.zeros(lanes, np.int32)
        self._steps = 0
        self._rescale()
        self._predict_after(self._last)

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each id's start in the mixture's cumulative distribution, and its probability."""
        start = self._weight0 * self._cumulative.take(ids)
        size = self._weight0 * self._frequency.take(ids)
        for prediction, mass in self._guesses:
            start += mass * (prediction < ids)
            size += mass * (prediction == ids)
        return start.astype(np.uint64), size.astype(np.uint64)

    def id_at(self, target: np.ndarray) -> np.ndarray:
        """Find the id whose interval contains `target`: subtract orders 1-2, look up order 0."""
        (pred1, mass1), (pred2, mass2) = self._guesses
        start1 = self._weight0 * self._cumulative.take(pred1) + mass2 * (pred2 < pred1)
        start2 = self._weight0 * self._cumulative.take(pred2)
        start2 += mass1 * (pred1 <= pred2)
        residual = target - np.minimum(np.maximum(target - start1, 0), mass1)
        residual -= np.minimum(np.maximum(target - start2, 0), mass2)
        if self._owner is None:
            self._owner = np.arange(len(self._frequency), dtype=np.int32).repeat(
                self._frequency
            )
        return self._owner.take((residual / self._weight0).astype(np.intp))

    def learn(self, ids: np.ndarray) -> None:
        """Update the model with each lane's id and predict the next one."""
        self._stamps += len(ids) << 32
        order1_hit = self._order1.learn(ids, self._stamps).view(np.int8)
        order2_hit = self._order2.learn(ids, self._stamps).view(np.int8)
        self._recent.append((ids, 4 * self._situation + (order1_hit + 2 * order2_hit)))
        self._steps += 1
        # The distribution stabilizes as counts grow, so rebuild it only when they double.
        if self._steps.bit_count() == 1 and self._steps < _IDS_PER_LANE:
            self._count_recent()
            self._rescale()
        self._predict_after(ids)

    def _count_recent(self) -> None:
        ids, outcomes = map(np.concatenate, zip(*self._recent))
        self._id_counts += np.bincount(ids, minlength=len(self._id_counts))
        self._outcomes += np.bincount(outcomes, minlength=self._outcomes.size).reshape(
            -1, 4
        )
        self._recent = []

    def _rescale(self) -> None:
        frequency_budget = (1 << _FREQUENCY_BITS) - len(self._id_counts)
        scaled_counts = (
            self._id_counts * frequency_budget // max(self._id_counts.sum(), 1)
        )
        self._frequency = (1 + scaled_counts).astype(np.int32)
        self._cumulative = counts_to_bounds(self._frequency).astype(np.int32)
        self._owner = None
        # The "no hit" count is never 0, so the order-0 weight and all probabilities stay positive.
        rates = (self._outcomes << _WEIGHT_BITS) // self._outcomes.sum(
            axis=1, keepdims=True
        )
        self._weights1 = rates[:, 1].astype(np.int32)
        self._weights2 = (rates[:, 2] + rates[:, 3]).astype(np.int32)

    def _predict_after(self, ids: np.ndarray) -> None:
        order1, order2 = self._order1, self._order2
        bigram_hash = (
            self._last.view(np.uint32) * 0x2C1B3C6D + ids.view(np.uint32) * 0x9E3779B1
        )
        order1.look_up(ids)
        order2.look_up(bigram_hash >> 32 - _ORDER2_BITS)
        self._last = ids
        agree = order1.guess == order2.guess
        self._situation = (
            order1.confidence << 4 | order2.confidence << 1 | agree
        ).astype(np.intp)
        weight1 = self._weights1.take(self._situation)
        weight2 = self._weights2.take(self._situation)
        self._weight0 = (1 << _WEIGHT_BITS) - weight1 - weight2
        self._guesses = (
            (order1.guess, weight1 << _FREQUENCY_BITS),
            (order2.guess, weight2 << _FREQUENCY_BITS),
        )


class _Encoder:
    def __init__(self, lanes: int, steps: int):
        self._low = np.zeros(lanes, np.uint64)
        self._range = np.full(lanes, _FULL_RANGE, np.uint64)
        self._words = np.empty(lanes * (steps + 2), np.uint64)
        self._firsts = np.arange(lanes) * (steps + 2)
        self._cursor = self._firsts.copy()

    def narrow(self, start: np.ndarray, size: np.ndarray) -> None:
        unit = self._range >> _PROBABILITY_BITS
        self._low += unit * start
        self._range = unit * size
        self._emit(np.flatnonzero(self._range < _LEAST_RANGE))

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """Flush all lanes, propagate carries, and return the code words and per-lane counts."""
        for _ in range(2):
            self._emit(np.arange(len(self._low)))
        counts = self._cursor - self._firsts
        words = self._words[concat_ranges(self._firsts, counts)]
        while len(carry_indices := np.flatnonzero(words >= 1 << 32)):
            words[carry_indices] -= 1 << 32
            words[carry_indices - 1] += 1
        return words, counts

    def _emit(self, lane_indices: np.ndarray) -> None:
        low = self._low[lane_indices]
        cursor = self._cursor[lane_indices]
        self._words[cursor] = low >> 31
        self._cursor[lane_indices] = cursor + 1
        self._low[lane_indices] = (low & _LEAST_RANGE - 1) << 32
        self._range[lane_indices] <<= 32


class _Decoder:
    def __init__(self, words: np.ndarray, counts: np.ndarray):
        # The state is 63 bits wide, so each refill spans two code words.
        self._straddling = words[:-1] << 31 | words[1:] >> 1
        lane_starts = counts_to_bounds(counts)[:-1]
        self._code = (
            words[lane_starts].astype(np.uint64) << 31 | words[lane_starts + 1] >> 1
        )
        self._range = np.full(len(counts), _FULL_RANGE, np.uint64)
        self._cursor = lane_starts + 1

    def target(self) -> np.ndarray:
        return (self._code // (self._range >> _PROBABILITY_BITS)).astype(np.int32)

    def narrow(self, start: np.ndarray, size: np.ndarray) -> None:
        unit = self._range >> _PROBABILITY_BITS
        self._code -= unit * start
        self._range = unit * size
        lane_indices = np.flatnonzero(self._range < _LEAST_RANGE)
        cursor = self._cursor[lane_indices]
        self._code[lane_indices] = (
            self._code[lane_indices] << 32 | self._straddling[cursor]
        )
        self._cursor[lane_indices] = cursor + 1
        self._range[lane_indices] <<= 32
