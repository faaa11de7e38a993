"""Toxicity by compression: which of two trained dictionaries makes a window of text shorter."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roost.llm.samples import column, labelled_texts
from roost.llm.tables import add_columns
from roost.llm.words import chunks, utf8_bytes

# Texts per label to train on.
TRAINING_TEXTS = 2000
DICTIONARY_BYTES = 8192
WINDOW_BYTES = 64
# A window ends at the last space among so many of its last bytes, or shares them with the next one.
MARGIN_BYTES = 24
SHARED_BYTES = 64
# How much more a false alarm counts than a miss: ordinary texts are far more numerous.
SPARED_WEIGHT = 3
# Bytes in the pieces of text that are counted to fill the toxic dictionary.
GRAM = 5
# The shortest text that a dictionary gives back.
LEAST_MATCH = 5
# Pieces in a row that compete for a place in the toxic dictionary, and the least bytes of a word to take along.
SEGMENT, WHOLE_WORD = 16, 8

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[0x41:0x5B] += 0x20
_FOLDED[[b for b in range(128) if not chr(b).isalpha()]] = 0x20


def grams(folded: np.ndarray) -> np.ndarray:
    """The ``GRAM`` bytes from each place on as a number."""
    padded = np.append(folded, np.full(GRAM - 1, 0x20, np.uint8)).astype(np.uint64)
    out = np.zeros(len(folded), np.uint64)
    for i in range(GRAM):
        out = (out << np.uint64(8)) | padded[i : i + len(folded)]
    return out


def _folded_texts(texts: pa.Array) -> list[bytes]:
    """Every text in lower case, all but letters as spaces, between two spaces; an empty text stays empty."""
    data, starts = utf8_bytes(texts)
    folded, starts = _FOLDED[data].tobytes(), starts.tolist()
    return [b" " + folded[a:b] + b" " if b > a else b"" for a, b in zip(starts[:-1], starts[1:], strict=True)]


def windows(text: bytes) -> list[bytes]:
    """A whole text as consecutive windows, cut at spaces, which both windows then hold.

    Where no space is near, as in a script without any, neighbours overlap instead.
    """
    out, start = [], 0
    while len(text) - start > WINDOW_BYTES:
        end = start + WINDOW_BYTES
        space = text.rfind(b" ", end - MARGIN_BYTES, end)
        out.append(text[start : space + 1 if space >= 0 else end])
        start = space if space >= 0 else end - MARGIN_BYTES
    return [*out, text[start:]] if text else out


def _ordinary_dictionary(texts: list[bytes]) -> bytes:
    """A dictionary's content; from too few texts for training, the texts themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts, k=64, d=6).as_bytes()
    except zstandard.ZstdError:
        return b" ".join(texts)[-DICTIONARY_BYTES:] or b" " * 8


def _evidence(toxic: np.ndarray, ordinary: np.ndarray, share: float) -> np.ndarray:
    """How surely pieces are more frequent in toxic texts: the log likelihood ratio against equal frequency."""
    both = toxic + ordinary
    ratio = toxic * np.log(np.maximum(toxic, 1) / np.maximum(both * share, 1e-9))
    ratio += ordinary * np.log(np.maximum(ordinary, 1) / np.maximum(both * (1 - share), 1e-9))
    return np.where(toxic > both * share, ratio, 0)


def _toxic_segments(toxic: list[bytes], ordinary: list[bytes]) -> list[bytes]:
    """The segments of whole toxic texts that ordinary texts lack most, the most telling last.

    As in zstandard's own training, each stretch of the texts in turn gives its best
    segment, whose pieces then count no more.  That training counts how frequent a piece
    is, which fills the dictionary with ordinary language; here it counts how surely the
    piece is more frequent than in ordinary texts, beyond what chance brings about among
    so many pieces.
    """
    parts = [grams(np.frombuffer(t, np.uint8)) for t in toxic]
    begins = np.cumsum([0, *map(len, parts)])
    text = b"".join(toxic)
    # A text counts once for each of its pieces, at the first place.
    first = np.zeros(len(text), bool)
    first[np.concatenate([np.unique(p, return_index=True)[1] + b for p, b in zip(parts, begins[:-1], strict=True)])] = True
    # Pieces that reach beyond the end of their text stand in no text.
    covered = np.zeros(len(text), bool)
    covered[np.maximum(0, begins[1:, None] - np.arange(1, GRAM))] = True
    first &= ~covered
    pieces, codes = np.unique(np.concatenate(parts), return_inverse=True)
    having = np.bincount(codes[first], minlength=len(pieces))
    known, had = np.unique(np.concatenate([np.unique(grams(np.frombuffer(t, np.uint8))) for t in ordinary]), return_counts=True)
    at = np.minimum(np.searchsorted(known, pieces), len(known) - 1)
    elsewhere = np.where(known[at] == pieces, had[at], 0)
    share = len(toxic) / (len(toxic) + len(ordinary))
    # Lets a few chance pieces in, which cost little, for the sake of rare insults.
    chance = 0.75 * np.log(len(pieces))
    places = np.argsort(codes, kind="stable")
    runs = np.searchsorted(codes[places], np.arange(len(pieces) + 1))

    stretches = np.linspace(0, len(text), max(1, min(DICTIONARY_BYTES // SEGMENT, len(text) // 1000)) + 1).astype(int)
    chosen: list[tuple[float, bytes]] = []
    room, found = DICTIONARY_BYTES, True
    while found and room > 0:
        found = False
        for low, high in zip(stretches[:-1].tolist(), stretches[1:].tolist(), strict=True):
            own = codes[low:high]
            worth = np.maximum(0, _evidence(having[own], elsewhere[own], share) - chance) * ~covered[low:high]
            sums = np.concatenate([[0], np.cumsum(worth)])
            length = min(SEGMENT, len(worth))
            values = sums[length:] - sums[:-length]
            best = int(values.argmax())
            if room <= 0 or values[best] < 1e-6:
                continue
            # The pieces around the most telling one that are nearly as telling, then the rest of a short word.
            weak = np.flatnonzero(worth[best : best + length] < 0.3 * worth[best : best + length].max())
            top = int(worth[best : best + length].argmax())
            left = int(weak[weak < top].max(initial=-1)) + 1
            right = int(weak[weak > top].min(initial=length))
            start, end = low + best + left, low + best + right
            core = np.unique(codes[start:end])
            end += GRAM - 1
            while end < len(text) and text[end - 1] != 0x20 and end - start < WHOLE_WORD:
                end += 1
            while start > 0 and text[start] != 0x20 and end - start < WHOLE_WORD:
                start -= 1
            chosen.append((float(values[best]), text[start:end]))
            room, found = room - (end - start), True
            # Pieces that overlap the segment anywhere owe it their frequency.
            near = np.concatenate([places[runs[c] : runs[c + 1]] for c in core])[:, None] + np.arange(1 - GRAM, GRAM)
            near = np.unique(np.clip(near, 0, len(text) - 1))
            near = near[~covered[near]]
            covered[near] = True
            np.subtract.at(having, codes[near[first[near]]], 1)
    return [segment for _, segment in sorted(chosen)]


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries and the calibrated thresholds."""

    ordinary: bytes
    toxic: bytes
    least_gain: float = 1.0
    dilution: float = 1.0
    half: float = 1.0

    @cached_property
    def _tools(self):
        made = []
        # Filled up with bytes that no text has, so that all else lies equally far back in both.
        for content in (self.ordinary + b"\x01" * len(self.toxic), self.ordinary + self.toxic):
            # The last eight bytes of a dictionary are never looked up.
            content += b"\x01" * 8
            # A strategy that takes every match: pricing matches first would pass over short words.
            options = zstandard.ZstdCompressionParameters(
                strategy=zstandard.STRATEGY_LAZY2, min_match=LEAST_MATCH, window_log=15, hash_log=14, chain_log=14, search_log=6,
                target_length=64, write_content_size=0, write_checksum=0, write_dict_id=0,
            )
            shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            shared.precompute_compress(compression_params=options)
            made.append(zstandard.ZstdCompressor(dict_data=shared, compression_params=options))
        return made

    def gains(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bytes that the toxic dictionary saves in each window of the whole texts, and the text each window is of."""
        ordinary, toxic = (tool.compress for tool in self._tools)
        # Text that both dictionaries hold pays for the block's header, so each saved byte shows.
        shared = self.ordinary[-SHARED_BYTES:]
        saved, counts = [], []
        for text in _folded_texts(texts):
            cut = windows(text)
            counts.append(len(cut))
            saved += [len(ordinary(w)) - len(toxic(w)) for w in [shared + w for w in cut]]
        return np.array(saved, float), np.repeat(np.arange(len(texts)), np.array(counts, np.int64))

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Per text the bytes saved in windows that save at least ``least_gain``, for its number of windows."""
        return _diluted(*self.gains(texts), len(texts), self.least_gain, self.dilution)


def _diluted(saved: np.ndarray, owners: np.ndarray, count: int, least_gain: float, dilution: float) -> np.ndarray:
    good = saved >= least_gain
    sums = np.bincount(owners[good], saved[good], minlength=count)
    return sums / np.maximum(1, np.bincount(owners, minlength=count)) ** dilution


def train_toxicity(texts: pa.Array, labels: np.ndarray) -> ToxicityModel:
    """Train the dictionaries and choose the thresholds that separate the two labels best."""
    folded = _folded_texts(texts)
    toxic, ordinary = ([t for t, label in zip(folded, labels, strict=True) if t and label == wanted] for wanted in (1, 0))
    if not toxic or not ordinary:
        return ToxicityModel(b" " * 8, b"")
    plain, segments = _ordinary_dictionary(ordinary), _toxic_segments(toxic, ordinary)
    # Ordinary texts hold a few toxic words as well; in both dictionaries they would save nothing.
    for segment in segments:
        word = segment.strip() if len(segment.strip()) >= LEAST_MATCH else segment
        plain = plain.replace(word, b"\x01" * len(word))
    model = ToxicityModel(plain, b"".join(segments))

    best = (-1.0, 1.0, 1.0, 1.0)
    saved, owners = model.gains(texts)
    for least_gain in range(1, 5):
        # Chance savings grow with a text's length; how much of it to take off is calibrated too.
        for dilution in (0.5, 0.75, 1.0):
            evidence = _diluted(saved, owners, len(texts), least_gain, dilution)
            levels = np.unique(np.append(evidence, 0))
            clean, bad = np.sort(evidence[labels == 0]), np.sort(evidence[labels == 1])
            # Halfway between two neighbours, so that other texts have room on both sides.
            halves = (levels[1:] + levels[:-1]) / 2
            if len(halves):
                right = 1 - np.searchsorted(bad, halves) / len(bad) + SPARED_WEIGHT * np.searchsorted(clean, halves) / len(clean)
                at = int(right.argmax())
                best = max(best, (float(right[at]), float(least_gain), dilution, float(halves[at])))
    return ToxicityModel(model.ordinary, model.toxic, *best[1:])


def _score(shared):
    def start():
        model: ToxicityModel = shared.value

        def compute(texts: pa.Array) -> list[pa.Array]:
            found = [model.evidence(part) for _, part in chunks(texts)]
            evidence = np.concatenate([*found, np.zeros(0)])
            return [pa.array(1 - 0.5 ** (evidence / model.half), pa.float64())]

        return compute

    return start


def score_toxicity(
    docs: DataFrame, key: str, text: str, labels: DataFrame, *, training_texts: int = TRAINING_TEXTS
) -> DataFrame:
    """Score every whole text from 0 to 1, toxic from 0.5 on; returns ``key`` and ``score``.

    Learns from about ``training_texts`` texts per label of ``labels`` (the key and
    ``label``, 1 for toxic).  A text's windows are compressed with a dictionary trained on
    ordinary text and with one that also knows toxic text; the bytes the second saves are
    the evidence, for the text's length.  Empty texts and NULL score 0, as does every text if a label is missing.
    """
    sample = labelled_texts(docs, labels, key, text, training_texts)
    wanted = column(sample, "label").to_numpy(zero_copy_only=False)
    shared = docs.sparkSession.sparkContext.broadcast(train_toxicity(column(sample, "text"), wanted))
    return add_columns(docs.select(key, F.col(text)), text, "score double", _score(shared), keep=[key])
