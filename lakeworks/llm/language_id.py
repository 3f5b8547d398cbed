"""Language of whole texts: the family first, then the language within it.

Both decisions are votes of one-versus-one linear support vector machines over hashed byte
trigrams. Telling families apart first leaves each machine inside a family with a single,
harder question, such as French or Spanish.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

UNDETERMINED = "und"

# ISO 639-1 codes by language family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "uralic": ["et", "fi", "hu"],
    "turkic": ["az", "kk", "ky", "tr", "uz"],
    "indo-aryan": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
    "semitic": ["am", "ar", "he", "mt"],
}

BINS = 2_048
SAMPLE_PER_LANGUAGE = 400  # labelled texts that a model is fitted on, about
PIECE = 1 << 20            # bytes of a text whose trigrams are counted at once


def family_of(lang: str) -> str:
    return next((family for family, members in FAMILIES.items() if lang in members), lang)


def trigram_profile(text: str | None) -> np.ndarray:
    """Hashed counts of the byte trigrams of the whole lower-cased text, damped, of length 1."""
    octets = np.frombuffer(f" {text or ''} ".lower().encode("utf-8", "replace"), np.uint8)
    counts = np.zeros(BINS)
    for i in range(0, len(octets) - 2, PIECE):
        part = octets[i:i + PIECE + 2].astype(np.uint32)
        code = (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435761)
        counts += np.bincount(code >> np.uint32(21), minlength=BINS)
    damped = np.sqrt(counts)
    return damped / max(np.linalg.norm(damped), 1e-9)


@F.pandas_udf(ArrayType(DoubleType()))
def _profiles(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: trigram_profile(t).tolist())


class Model:
    """The machines of each decision: class pairs with their weights and intercepts.

    The decision between families has the key None, which no family or language can have.
    """

    def __init__(self, machines: dict[str | None, list[tuple[str, str, np.ndarray, float]]], classes: dict[str | None, list[str]]):
        self.machines, self.classes = machines, classes

    def _vote(self, decision: str | None, profile: np.ndarray) -> tuple[str, float]:
        """The class with most pairwise wins, and how sure its closest comparison is (0.5 to 1)."""
        classes = self.classes[decision]
        wins, sure = dict.fromkeys(classes, 0.0), dict.fromkeys(classes, 1.0)
        for a, b, weights, intercept in self.machines[decision]:
            chance = 1 / (1 + np.exp(-3 * np.clip(profile @ weights + intercept, -100, 100)))
            for name, p in ((a, chance), (b, 1 - chance)):
                wins[name] += (p >= 0.5) + p / len(classes) / 2
                sure[name] = min(sure[name], p)
        best = max(classes, key=lambda c: (wins[c], c))
        return best, float(sure[best])

    def predict(self, text: str) -> tuple[str, float]:
        profile = trigram_profile(text)
        family, first = self._vote(None, profile)
        lang, second = self._vote(family, profile)
        # The only language of its family is no second choice: it is as sure as the family.
        return lang, first * (second if len(self.classes[family]) > 1 else first)


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang") -> Model | None:
    """Fit on a sample of the rows with a text and a language; None if there is no such row.

    The sample takes about ``SAMPLE_PER_LANGUAGE`` different texts of each language, or all that
    there are, picked by a hash of the text. Copies count once.
    """
    rows = labelled.select(F.col(f"`{lang}`").alias("lang"), F.col(f"`{text}`").alias("text")).dropna()
    different = rows.select("lang", F.xxhash64("text")).distinct()
    share = {r["lang"]: min(1.0, SAMPLE_PER_LANGUAGE / r["n"]) for r in different.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not share:
        return None
    limits = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])
    chosen = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < limits[F.col("lang")] * 1_000_000).distinct()
    families = F.create_map(*[F.lit(x) for name in share for x in (name, family_of(name))])
    sample = (chosen.select("lang", families[F.col("lang")].alias("family"), array_to_vector(_profiles("text")).alias("features"))
              .checkpoint())
    classes = {None: sorted({family_of(x) for x in share})}
    classes |= {f: sorted(x for x in share if family_of(x) == f) for f in classes[None]}

    def machine(kind: str, a: str, b: str) -> tuple[str, str, np.ndarray, float]:
        pair = sample.filter(F.col(kind).isin(a, b)).withColumn("label", (F.col(kind) == a).cast("double"))
        found = LinearSVC(maxIter=30, regParam=1e-4, standardization=False).fit(pair)
        return a, b, found.coefficients.toArray(), found.intercept

    return Model({d: [machine("family" if d is None else "lang", a, b) for a, b in combinations(names, 2)]
                  for d, names in classes.items()}, classes)


def identified(model: Model | None, text: Column) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) for a text column.

    A text that is null or has no letter is undetermined, with score 0, as is any text if there is
    no model.
    """
    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown
    lettered = F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))
    return F.when(lettered, predict(F.coalesce(text, F.lit("")))).otherwise(unknown)
