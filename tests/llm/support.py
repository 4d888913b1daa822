"""Synthetic text generators and brute-force helpers for the corpus operator tests."""

import random
from collections.abc import Iterable

TEXT_SCHEMA = "doc_id long, text string"
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = {
    "en": "th he ing er an wh sh ly ed ou ea st",
    "de": "sch ung ei ich ü ä pf tz keit ge ver au",
    "fr": "é eau oi ç è ment eux ai que ier ê elle",
}


def generate_words(n_words: int, seed: int, language: str = "en") -> list[str]:
    rng = random.Random(seed)
    syllables = _SYLLABLES[language].split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(n_words)
    ]


def generate_text(n_words: int, seed: int, language: str = "en") -> str:
    return " ".join(generate_words(n_words, seed, language))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def has_python_udf(plan: str) -> bool:
    return any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
