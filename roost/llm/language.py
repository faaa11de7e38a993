"""Language identification: the language family first, then linear support vector machines within it."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roost.llm.samples import column, labelled_texts
from roost.llm.tables import add_columns, unused_name
from roost.llm.words import chunks, utf8_bytes

# Families of closely related languages; any other language is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fy", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
}
UNDETERMINED = "und"
# Texts per language to train on; more change nothing once the machines have settled.
TRAINING_TEXTS = 500
FEATURES = 4096
# A text too short to tell counts as if so many usual letter triples followed it.
USUAL_TRIPLES = 20
# Texts whose triples are counted side by side; the counts take 8 bytes per text and feature.
COUNTED_TEXTS = 256
# Brings the shares of single letter triples near 1, where the machines' steps are well-sized.
_SCALE = 30.0

_SPACE = np.uint32(0x20)
_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[0x41:0x5B] += 0x20
_FOLDED[[b for b in range(128) if not chr(b).isalpha()]] = _SPACE


def letter_triples(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A feature number for each byte and the two behind it, in lower case, all but letters as spaces.

    Texts lie end to end, with ``starts`` as ``utf8_bytes`` gives them; behind each one stand spaces.
    """
    first = _FOLDED[data]
    second, third = np.append(first[1:], _SPACE), np.append(first[2:], [_SPACE, _SPACE])[: len(first)]
    last = starts[1:][starts[1:] > 0] - 1
    second[last] = third[last] = third[np.maximum(last - 1, 0)] = _SPACE
    triples = first | (second << np.uint32(8)) | (third << np.uint32(16))
    return (triples * np.uint32(0x9E3779B1)) >> np.uint32(20)


@dataclass(frozen=True)
class Machines:
    """One-versus-one separators: ``weights`` and ``bias`` per pair of classes (positive: the first)."""

    classes: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray
    bias: np.ndarray

    def decide(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per row the class that wins most pairs (then by margins), and its narrowest margin."""
        votes = np.zeros((len(margins), len(self.classes)))
        narrowest = np.full(votes.shape, np.inf)
        for i, (a, b) in enumerate(self.pairs):
            margin = margins[:, i]
            votes[:, a] += (margin > 0) + np.tanh(margin) * 1e-3
            votes[:, b] += (margin <= 0) - np.tanh(margin) * 1e-3
            narrowest[:, a] = np.minimum(narrowest[:, a], margin)
            narrowest[:, b] = np.minimum(narrowest[:, b], -margin)
        best = votes.argmax(1)
        return best, narrowest[np.arange(len(best)), best]


def _separate(rows: np.ndarray, signs: np.ndarray, passes: int = 20, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """A linear support vector machine by stochastic subgradient steps, averaged over the later half."""
    generator = np.random.default_rng(0)
    rows = np.hstack([rows, np.ones((len(rows), 1), rows.dtype)])
    weights, mean, step, kept = np.zeros(rows.shape[1]), np.zeros(rows.shape[1]), 0, 0
    for turn in range(passes):
        for i in generator.permutation(len(rows)):
            step += 1
            rate = 1 / (penalty * (step + 1 / penalty))
            inside = signs[i] * (rows[i] @ weights) < 1
            weights *= 1 - rate * penalty
            if inside:
                weights += rate * signs[i] * rows[i]
        if 2 * turn >= passes:
            mean, kept = mean + weights, kept + 1
    mean = mean / max(1, kept)
    return mean[:-1], float(mean[-1])


def _machines(rows: np.ndarray, labels: np.ndarray) -> Machines:
    classes = sorted(set(labels.tolist()))
    pairs = list(combinations(range(len(classes)), 2))
    weights, bias = np.zeros((len(pairs), rows.shape[1])), np.zeros(len(pairs))
    for i, (a, b) in enumerate(pairs):
        own = np.isin(labels, [classes[a], classes[b]])
        weights[i], bias[i] = _separate(rows[own], np.where(labels[own] == classes[a], 1.0, -1.0))
    return Machines(classes, pairs, weights, bias)


@dataclass(frozen=True)
class LanguageModel:
    """Machines between families, and for each family between its languages.

    ``likeness`` has a column per language of ``codes``: how much more frequent each letter
    triple is there than if all were equally frequent, as a logarithm.  ``usual`` is the
    median over the language's texts, and texts below ``least`` are not in that language.
    """

    families: Machines
    languages: dict[str, Machines]
    codes: list[str]
    likeness: np.ndarray
    usual: np.ndarray
    least: np.ndarray


def _likeness(rows: np.ndarray, labels: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    codes = sorted(set(labels.tolist()))
    columns, usual, least = [], [], []
    for code in codes:
        own = rows[labels == code] / _SCALE
        columns.append(np.log(own.mean(0) * FEATURES + 0.01))
        low, middle = np.quantile(own @ columns[-1], [0.01, 0.5])
        usual.append(middle)
        # Far below nearly all labelled texts; other languages lie several units lower.
        least.append(middle - max(2.5, 4 * (middle - low)))
    return codes, np.array(columns).T, np.array(usual), np.array(least)


def train_language_model(texts: pa.Array, languages: list[str]) -> LanguageModel:
    """Learn from whole texts and their language codes."""
    family_of = {code: family for family, codes in FAMILIES.items() for code in codes}
    rows = np.zeros((len(texts), FEATURES), np.float32)
    for i in range(len(texts)):
        triples = letter_triples(*utf8_bytes(texts.slice(i, 1)))
        rows[i] = np.bincount(triples, minlength=FEATURES) * (_SCALE / max(1, len(triples)))
    labels = np.array(languages, dtype=object)
    families = np.array([family_of.get(code, code) for code in languages], dtype=object)
    within = {f: _machines(rows[families == f], labels[families == f]) for f in sorted(set(families.tolist()))}
    return LanguageModel(_machines(rows, families), within, *_likeness(rows, labels))


def _mean_weights(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Per text the mean, over its letter triples, of their rows in ``weights``.

    Triples are counted once, whatever the number of columns; a matrix product does the rest.
    """
    out = np.zeros((len(texts), weights.shape[1]))
    for first, part in chunks(texts):
        data, starts = utf8_bytes(part)
        triples = letter_triples(data, starts)
        for low in range(0, len(part), COUNTED_TEXTS):
            ends = starts[low : low + COUNTED_TEXTS + 1]
            sizes = np.diff(ends)
            places = np.repeat(np.arange(len(sizes)) * FEATURES, sizes) + triples[ends[0] : ends[-1]]
            counts = np.bincount(places, minlength=len(sizes) * FEATURES).reshape(-1, FEATURES)
            shares = counts / np.maximum(sizes, 1)[:, None].astype(np.float32)
            out[first + low : first + low + len(sizes)] = shares.astype(np.float32) @ weights
    return out


def _classify(model: LanguageModel):
    machines = [model.families, *model.languages.values()]
    # A weight of the mean is the text's weight, so that each separator's bias joins its weights.
    weights = np.vstack([m.weights * _SCALE + m.bias[:, None] for m in machines] + [model.likeness.T]).T.astype(np.float32)
    ends = np.cumsum([len(m.pairs) for m in machines])

    def compute(texts: pa.Array) -> list[pa.Array]:
        *margins, likeness = np.split(_mean_weights(texts, weights), ends, axis=1)
        sizes = np.diff(utf8_bytes(texts)[1])[:, None]
        unlike = (likeness * sizes + model.usual * USUAL_TRIPLES) / (sizes + USUAL_TRIPLES) < model.least
        family, sure = model.families.decide(margins[0])
        named, score = np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
        for i, name in enumerate(model.families.classes):
            own = np.flatnonzero(family == i)
            place = list(model.languages).index(name)
            language, margin = model.languages[name].decide(margins[1 + place][own])
            named[own] = np.array(model.languages[name].classes, dtype=object)[language]
            score[own] = 1 / (1 + np.exp(-np.clip(np.minimum(sure[own], margin), -30, 30)))
            # The best of the learnt languages need not be the text's own.
            code = np.array([model.codes.index(c) for c in model.languages[name].classes])[language]
            score[own[unlike[own, code]]] /= 2
        for i, text in enumerate(texts):
            # Most texts have a letter right at the start, so this ends at once.
            if not text.is_valid or not any(c.isalpha() for c in text.as_py()):
                named[i], score[i] = UNDETERMINED, 0.0
        return [pa.array(named, pa.string()), pa.array(score, pa.float64())]

    return compute


def identify_languages(
    docs: DataFrame, key: str, text: str, language: str, learn: Column, *, training_texts: int = TRAINING_TEXTS
) -> tuple[DataFrame, str, str]:
    """Add every document's predicted language and a score from 0 to 1.

    The model learns from about ``training_texts`` whole texts per value of
    ``language``, among rows where ``learn`` holds.  Predictions use the text alone.  A
    NULL text, one without letters, and any text if there was nothing to learn from, is
    ``und`` with score 0; one unlike the learnt texts of its language scores below 0.5.  Returns the documents and the names of the new columns.
    """
    labels = docs.where(learn).select(key, F.col(language).alias("label"))
    sample = labelled_texts(docs.where(learn), labels, key, text, training_texts)
    name, score = unused_name(docs, "_language"), unused_name(docs, "_language_score")
    if not len(sample):
        return docs.withColumns({name: F.lit(UNDETERMINED), score: F.lit(0.0)}), name, score
    model = train_language_model(column(sample, "text"), column(sample, "label").to_pylist())
    shared = docs.sparkSession.sparkContext.broadcast(model)
    found = add_columns(docs, text, f"{name} string, {score} double", lambda: _classify(shared.value))
    return found, name, score


def in_known_language(docs: DataFrame, key: str, text: str, language: str, *, least_score: float = 0.5) -> DataFrame:
    """Keep the documents whose language can be told, with their columns as they are.

    Without any labelled text nothing can be told, and all documents stay.

    A text whose best language loses against another one scores below 0.5, and so does one
    that is unlike the labelled texts of that language: another language, or gibberish.
    """
    found, name, score = identify_languages(docs, key, text, language, F.lit(True))
    if not found.where(F.col(name) != UNDETERMINED).head(1):
        return docs
    return found.where((F.col(name) != UNDETERMINED) & (F.col(score) >= least_score)).select(*docs.columns)
