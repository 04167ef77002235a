"""Standard licence notice templates and synthetic training examples generated from them."""

from __future__ import annotations

import random
from collections.abc import Iterator
from itertools import chain

UNKNOWN = "unknown"

_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Available under",
    "Distributed under the terms of",
    "This work is licensed under",
)

# Names used in notices for each licence family, keyed by the stem of its SPDX identifier.
_LICENSE_NAMES = {
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "BSD": ("the BSD License", "the BSD 3-Clause License"),
    "Apache": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "MPL": ("the Mozilla Public License, v. 2.0", "the MPL 2.0"),
    "EPL": ("the Eclipse Public License, v. 2.0", "the EPL 2.0"),
    "GPL": ("the GNU General Public License", "the GNU GPL", "GPLv3", "GPLv2"),
    "LGPL": ("the GNU Lesser General Public License", "the GNU LGPL"),
    "AGPL": ("the GNU Affero General Public License", "the GNU AGPL"),
    "CC0": ("CC0 1.0", "the Creative Commons Zero Public Domain Dedication"),
    "Unlicense": ("the Unlicense",),
}
_CREATIVE_COMMONS_FAMILIES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
    "NC": "NonCommercial",
}

# Opening phrases of licence texts and of proprietary rights statements.
_LICENSE_OPENINGS = (
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification",
    ),
    ("Apache", "Apache License Version 2.0, January 2004"),
    ("Apache", "you may not use this file except in compliance with the License"),
    ("MPL", "Mozilla Public License Version 2.0"),
    (
        "MPL",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    ("GPL", "GNU General Public License Version 2, June 1991"),
    ("GPL", "GNU General Public License Version 3, 29 June 2007"),
    (
        "GPL",
        "redistribute it and/or modify it under the terms of the GNU General Public License",
    ),
    (
        "LGPL",
        "redistribute it and/or modify it under the terms of the GNU Lesser General Public",
    ),
    (
        "AGPL",
        "redistribute it and/or modify it under the terms of the GNU Affero General Public",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("proprietary", "All rights reserved"),
    (
        "proprietary",
        "No part of this publication may be reproduced without written permission",
    ),
    ("proprietary", "Unauthorized copying of this file is strictly prohibited"),
)

# Sentences that resemble a notice of a known family but are not one.
_HARD_NEGATIVES = (
    *(f"{prefix} a separate commercial license" for prefix in _NOTICE_PREFIXES),
    *(f"{prefix} state law" for prefix in _NOTICE_PREFIXES),
    "The pilot had a license and was released under supervision",
    "The general public is free to work here without charge",
    "They studied at MIT and later worked on the Apache server, version 2.0",
    "All seats are reserved, and the rights of any person are subject to the terms",
    "The GNU tools distribute a binary file from the source code",
    "A creative writing class meets in the commons, with attribution of zero marks",
    "Permission was granted to copy the publication",
    *(
        f"Whoever works at {family} needs a driving license"
        for family in _LICENSE_NAMES
    ),
)

# Fictional licences teach the model that the words around a name do not determine its family.
_FICTIONAL_LICENSE_NAMES = (
    "the Heron License",
    "the Walnut Public License, v. 2.0",
    "the Quartz License, Version 2.0",
    "the Harbour General License 4.0 International",
)
_NEGATION_PREFIXES = ("This code is not", "It was never", "The files are no longer")


def templates() -> Iterator[tuple[str, str]]:
    """Yield every standard notice template as (family, text)."""
    for family, names in _get_license_names().items():
        yield family, f"SPDX-License-Identifier: {family}"
        yield from (
            (family, text) for text in (f"License: {family}", f"is {family} licensed")
        )
        yield from (
            (family, text) for name in names for text in _generate_notices(name)
        )
    yield from _LICENSE_OPENINGS


def generate_synthetic_examples(n_variants: int = 8) -> Iterator[tuple[str, str]]:
    """Yield labelled templates, hard negatives and negated notices, each with noisy variants."""
    rng = random.Random(0)
    noise_words = list(dict.fromkeys(" ".join(_HARD_NEGATIVES).split()))
    names = list(chain(*_get_license_names().values()))
    fictional = [
        text for name in _FICTIONAL_LICENSE_NAMES for text in _generate_notices(name)
    ]
    negated = [
        f"{rng.choice(_NEGATION_PREFIXES)} {prefix} {name}{alternative}"
        for name in names
        for prefix in _NOTICE_PREFIXES[:4]
        for alternative in ("", f" or {rng.choice(names)}")
    ]
    negatives = [
        (UNKNOWN, text) for text in (*_HARD_NEGATIVES * 3, *fictional * 2, *negated)
    ]
    for family, text in (*templates(), *_LICENSE_OPENINGS * 2, *negatives):
        yield family, text
        for _ in range(n_variants):
            words = text.split()
            if family != UNKNOWN and len(words) > 5 and rng.random() < 0.5:
                del words[rng.randrange(len(words) // 2)]
            # Copyright lines often reserve all rights even when a licence then grants some.
            if family not in (UNKNOWN, "proprietary") and rng.random() < 0.15:
                words.append("All rights reserved")
            before, after = (
                rng.sample(noise_words, rng.randrange(5)) for _ in range(2)
            )
            yield family, " ".join([*before, *words, *after])


def _get_license_names() -> dict[str, tuple[str, ...]]:
    names = dict(_LICENSE_NAMES)
    for code in _CREATIVE_COMMONS_FAMILIES:
        full_name = "-".join(_CREATIVE_COMMONS_TERMS[term] for term in code.split("-"))
        names[f"CC-{code}"] = (
            f"CC {code} 4.0",
            f"the Creative Commons {full_name} License",
            f"a Creative Commons {full_name} 4.0 International License",
        )
    return names


def _generate_notices(name: str) -> list[str]:
    """Return notice sentences, a `License:` line and, for multi-word names, the bare title."""
    title = name.removeprefix("the ").removeprefix("a ")
    sentences = [f"{prefix} {name}" for prefix in _NOTICE_PREFIXES]
    return [*sentences, f"License: {title}", *[title] * (" " in title)]
