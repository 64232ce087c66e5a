"""Synthetic labelled training paragraphs, generated from the public wording of licence notices."""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence

from kinrisk.llm.licenses.templates import (
    LICENSE_FAMILIES,
    GRANT_PREFIXES,
    GRANT_SUFFIXES,
    LICENSE_FIELD_LABELS,
    HARD_NEGATIVES,
    PROPRIETARY,
    RIGHTS_RESERVED_NOTICES,
)
from kinrisk.llm.licenses.words import tokenize

_SUBJECTS = (
    "This work is",
    "This file is",
    "The software is",
    "Text is",
    "This project is",
)
_SUBJECTS += ("Dieses Werk ist", "Ce contenu est", "Esta obra está", "", "", "")
_VERSIONS = (
    "",
    "",
    "",
    "license",
    "version 2",
    "or any later version",
    "4.0 International",
)
_VERSIONS += ("only",)


def generate_synthetic_notices(seed: int = 0) -> Iterator[tuple[str, tuple[str, ...]]]:
    """Yield an infinite stream of (paragraph, families) pairs, including many hard negatives."""
    rng = random.Random(seed)
    notices = {name: spec.notices for name, spec in LICENSE_FAMILIES.items()}
    notices[PROPRIETARY] += RIGHTS_RESERVED_NOTICES
    named_families = [name for name, spec in LICENSE_FAMILIES.items() if spec.names]
    name_words = {
        word
        for spec in LICENSE_FAMILIES.values()
        for name in spec.names
        for word in tokenize(name)
    }
    sentences = [
        *HARD_NEGATIVES,
        *(text for templates in notices.values() for text in templates),
    ]
    filler_words = sorted(
        {word for text in sentences for word in tokenize(text)} - name_words
    )

    def sample_words(words: Sequence[str], n: int) -> str:
        return " and ".join(rng.choices(words, k=n))

    def apply_word_dropout(text: str) -> str:
        words = text.split()
        return " ".join(word for word in words if len(words) < 10 or rng.random() > 0.1)

    def generate_grant(*licenses: str) -> str:
        license_list = rng.choice([" or ", " and "]).join(
            f"{name} {rng.choice(_VERSIONS)}" for name in licenses
        )
        subject = rng.choice(_SUBJECTS)
        article = rng.choice(["the", "a", "", ""])
        variant_weights = {
            f"{subject} {rng.choice(GRANT_PREFIXES)} {article} {license_list}": 6,
            f"{rng.choice(LICENSE_FIELD_LABELS)}: {license_list}": 2,
            f"{subject} {' or '.join(licenses)} {rng.choice(GRANT_SUFFIXES)}": 1,
            f"{' or '.join(licenses)} version 2": 1,
        }
        return rng.choices(list(variant_weights), variant_weights.values())[0]

    def generate_positive(family: str) -> tuple[str, tuple[str, ...]]:
        if family not in named_families or notices[family] and rng.random() < 0.3:
            return apply_word_dropout(rng.choice(notices[family])), (family,)
        families = (family, rng.choice(named_families))[: rng.choice([1, 1, 1, 2])]
        return (
            generate_grant(
                *(rng.choice(LICENSE_FAMILIES[name].names) for name in families)
            ),
            families,
        )

    negative_generators = [
        lambda: apply_word_dropout(rng.choice(HARD_NEGATIVES)),
        lambda: generate_grant(
            f"x{rng.getrandbits(30)} {rng.choice(['', 'License', 'Public License'])}"
        ),
        lambda: sample_words(sorted(name_words), rng.randint(0, 2)),
        lambda: sample_words(filler_words, rng.randint(1, 40)),
    ]
    while True:
        text, families = generate_positive(rng.choice(list(LICENSE_FAMILIES)))
        if rng.random() < 0.3:
            text, families = rng.choice(negative_generators)(), ()
        if rng.random() < 0.1:
            text, families = f"{rng.choice(RIGHTS_RESERVED_NOTICES)} {text}", (
                PROPRIETARY,
                *families,
            )
        yield f"{sample_words(filler_words, rng.choice([0, 0, 2, 8]))} and {text}", families
