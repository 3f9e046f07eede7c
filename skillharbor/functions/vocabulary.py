"""A fixed skill vocabulary for encoding skill sets as integer ids and model features."""

from __future__ import annotations

from collections.abc import Iterable
from zlib import crc32

from pyspark.sql import Column
from pyspark.sql import functions as F

from skillharbor.functions.literals import complex_literal

LEVEL_FEATURE = "seniority"


class Vocabulary:
    """Skills in code point order. A skill's id is its zero-based index, so ids and names sort identically."""

    def __init__(self, skills: Iterable[str]):
        self.skills = sorted(set(skills))

    def __len__(self) -> int:
        return len(self.skills)

    @property
    def features(self) -> list[str]:
        """The model's feature names: the seniority level, then one binary flag per skill."""
        return [LEVEL_FEATURE, *self.skills]

    def names(self) -> Column:
        return complex_literal(self.skills, "array<string>")

    def all_ids(self) -> Column:
        return complex_literal(list(range(len(self))), "array<int>")

    def name(self, skill_id: Column) -> Column:
        return F.get(self.names(), skill_id)

    def named(self, ids: Column) -> Column:
        return F.transform(ids, lambda skill_id: self.name(skill_id))

    def id_of(self, skill: Column) -> Column:
        """Return a skill's id, or null. Names are hash-bucketed because Spark searches arrays and maps linearly."""
        buckets = [{} for _ in range(len(self) + 1)]
        for skill_id, name in enumerate(self.skills):
            buckets[crc32(name.encode()) % len(buckets)][name] = skill_id
        bucket = F.get(
            complex_literal(buckets, "array<map<string,int>>"),
            F.crc32(skill) % len(buckets),
        )
        return F.try_element_at(bucket, skill)

    def known(self, skills: Column) -> Column:
        """Filter ``skills`` to those in the vocabulary, preserving order."""
        return F.filter(skills, lambda skill: F.isnotnull(self.id_of(skill)))

    def ids(self, skills: Column) -> Column:
        """Map ``skills`` to ids, dropping any that are not in the vocabulary."""
        return F.array_compact(F.transform(skills, lambda skill: self.id_of(skill)))
