"""Identifying the language of a text, family first.

Languages of one family share many letter sequences, so a single classifier confuses
them. Here one set of linear support vector machines tells the family, and another,
trained on that family alone, separates its languages, one machine for each pair.
Texts are described by the frequencies of their three-byte sequences, hashed into a
fixed number of cells.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm.words import buffer, map_texts

CELLS = 2048
UNKNOWN = "und"
#: Languages by family. A language that is not named here is a family of its own.
FAMILIES = {
    "germanic": "af da de en is lb nb nl nn no sv",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "turkic": "az kk tr uz",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "semitic": "ar he mt",
}
_FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages.split()}


def sequences(texts: pa.Array) -> np.ndarray:
    """For each text a row of square roots of sequence frequencies, of length 1 (0 without any)."""
    data, offsets = buffer(texts)
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    data[data < 97] = 32  # digits and punctuation say little about a language
    code = (data[:-2] | data[1:-1] << 8 | data[2:] << 16) * np.uint32(2654435761) >> np.uint32(21) if len(data) > 2 else data[:0]
    rows = np.zeros((len(texts), CELLS), dtype=np.float32)
    for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        if b - a > 2:
            rows[i] = np.sqrt(np.bincount(code[a : b - 2], minlength=CELLS) / (b - a - 2))
    return rows


def has_letter(texts: pa.Array) -> np.ndarray:
    """Whether each text has a letter of any script."""
    return np.array([bool(t) and any(map(str.isalpha, t)) for t in texts.to_pylist()], dtype=bool)


def fit_svm(x: np.ndarray, side: np.ndarray, penalty: float = 1e-4, steps: int = 150) -> np.ndarray:
    """Weights and offset of a linear support vector machine with squared hinge loss; ``side`` is -1 or 1.

    Both sides weigh the same, however many rows they have. Uses accelerated gradients.
    """
    x = np.column_stack((x, np.ones(len(x), dtype=np.float32)))
    share = np.where(side > 0, 0.5 / max(1, (side > 0).sum()), 0.5 / max(1, (side < 0).sum())).astype(np.float32)
    w = look = np.zeros(x.shape[1], dtype=np.float32)
    for k in range(steps):
        short = np.maximum(0, 1 - side * (x @ look)) * share * side
        new = look + (2 * (short @ x) - penalty * look) / 4  # rows have length at most sqrt(2)
        w, look = new, new + k / (k + 3) * (new - w)
    return w


@dataclass
class Voters:
    """One machine for each pair of classes; the class with most votes wins, margins break ties."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray) -> Voters:
        classes = sorted(set(y))
        pairs = [fit_svm(x[(y == a) | (y == b)], np.where(y[(y == a) | (y == b)] == a, 1, -1).astype(np.float32)) for a, b in combinations(classes, 2)]
        return cls(classes, np.array(pairs, dtype=np.float32).reshape(-1, x.shape[1] + 1))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class of each row, and how sure it is (0.5 to 1)."""
        margin = x @ self.weights[:, :-1].T + self.weights[:, -1]
        votes, weakest = np.zeros((len(x), len(self.classes))), np.full((len(x), len(self.classes)), 30.0)
        for k, (a, b) in enumerate(combinations(range(len(self.classes)), 2)):
            for one, m in ((a, margin[:, k]), (b, -margin[:, k])):
                votes[:, one] += (m > 0) + 1e-3 * np.tanh(m)
                weakest[:, one] = np.minimum(weakest[:, one], m)
        best = votes.argmax(axis=1)
        return np.array(self.classes, dtype=object)[best], 1 / (1 + np.exp(-3 * np.maximum(0, weakest[np.arange(len(x)), best])))


@dataclass
class LanguageModel:
    family: Voters
    members: dict[str, Voters]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        x = sequences(texts)
        family, sure = self.family.predict(x)
        language = family.copy()
        for name, voters in self.members.items():
            at = np.flatnonzero(family == name)
            language[at], inner = voters.predict(x[at])
            sure[at] *= inner
        known = has_letter(texts)
        return np.where(known, language, UNKNOWN), np.where(known, sure, 0.0)


def fit_languages(documents: DataFrame, text: str = "text", language: str = "lang", sample_by: str = "doc_id", rows_each: int = 1000,
                  rows_all: int = 20_000) -> LanguageModel | None:
    """A model from documents of known language; None if there are none.

    Learns from about ``rows_each`` documents of each language, fewer if that would be more
    than ``rows_all`` together, drawn by a hash of the column ``sample_by``. So the driver
    holds a bounded table (8 kB a document) whatever the corpus and its languages.
    """
    known = documents.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(language).count().collect()}
    if not counts:
        return None
    rows_each = min(rows_each, rows_all / len(counts))
    share = F.pmod(F.xxhash64(sample_by), F.lit(1 << 30)) / (1 << 30)
    drawn = known.where(share < F.create_map(*[F.lit(v) for k, n in counts.items() for v in (k, rows_each / n)])[F.col(language)])
    rows = map_texts(drawn, text, lambda texts: [pa.array([r.tobytes() for r in sequences(texts)], pa.binary())], "cells binary", [language]).toArrow()
    x = np.frombuffer(b"".join(rows["cells"].to_pylist()), dtype=np.float32).reshape(-1, CELLS)
    y = np.array(rows[language].to_pylist(), dtype=object)
    family = np.array([_FAMILY_OF.get(v, v) for v in y], dtype=object)
    return LanguageModel(Voters.fit(x, family), {f: Voters.fit(x[family == f], y[family == f]) for f in sorted(set(family))})


def identify_languages(documents: DataFrame, model: LanguageModel | None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep``, ``lang_pred`` and ``score`` (0 to 1) of every document.

    A text that is null or has no letter, and any text without a model, is ``und`` with score 0.
    """
    def compute(texts: pa.Array) -> list[pa.Array]:
        if model is None:
            return [pa.array([UNKNOWN] * len(texts)), pa.array(np.zeros(len(texts)))]
        language, sure = model.predict(texts)
        return [pa.array(language, pa.string()), pa.array(sure)]

    return map_texts(documents, text, compute, "lang_pred string, score double", documents.columns if keep is None else keep)
