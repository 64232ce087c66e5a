"""License names, notice templates and related phrases."""

from __future__ import annotations

from typing import NamedTuple


class LicenseFamily(NamedTuple):
    """A license family with its terms category, aliases and standard notice sentences."""

    terms: str
    names: tuple[str, ...]
    notices: tuple[str, ...] = ()


def _format_templates(name: str, *templates: str) -> tuple[str, ...]:
    return tuple(template.format(name) for template in templates)


_FREE_SOFTWARE_TEMPLATE = (
    "is free software: you can redistribute it and/or modify it under the terms of the {} as"
    " published by the Free Software Foundation"
)
_COPYLEFT_TEMPLATE = (
    "The {} is a free, copyleft license for software and other kinds of works"
)
_RECEIVED_COPY_TEMPLATE = (
    "You should have received a copy of the {} along with this program."
)

PROPRIETARY = "proprietary"

# Known license families, with the aliases and notices that identify them in documents.
LICENSE_FAMILIES = {
    "AGPL": LicenseFamily(
        "copyleft",
        (
            "GNU Affero General Public License",
            "Affero General Public License",
            "Affero GPL",
            "GNU AGPL",
            "AGPL",
            "AGPLv3",
        ),
        _format_templates(
            "GNU Affero General Public License",
            _FREE_SOFTWARE_TEMPLATE,
            _COPYLEFT_TEMPLATE,
            _RECEIVED_COPY_TEMPLATE,
        ),
    ),
    "Apache": LicenseFamily(
        "permissive",
        ("Apache License", "Apache Software License", "Apache"),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this'
            " file except in compliance with the License.",
            '"License" shall mean the terms and conditions for use, reproduction, and distribution'
            " as defined by Sections 1 through 9 of this document.",
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ),
    ),
    "BSD": LicenseFamily(
        "permissive",
        ("BSD License", "BSD 3-Clause License", "Simplified BSD License", "BSD"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are"
            " permitted provided that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of"
            " conditions and the following disclaimer.",
        ),
    ),
    "CC-BY": LicenseFamily("attribution", ("CC BY", "Creative Commons Attribution")),
    "CC-BY-NC": LicenseFamily(
        "noncommercial",
        (
            "CC BY-NC",
            "CC BY-NC-SA",
            "CC BY-NC-ND",
            "Creative Commons Attribution-NonCommercial",
            "Creative Commons Attribution Non-Commercial",
            "Creative Commons Attribution-NonCommercial-ShareAlike",
            "Creative Commons Attribution-NonCommercial-NoDerivatives",
        ),
    ),
    "CC-BY-ND": LicenseFamily(
        "no derivatives",
        (
            "CC BY-ND",
            "Creative Commons Attribution-NoDerivatives",
            "Creative Commons Attribution-NoDerivs",
        ),
    ),
    "CC-BY-SA": LicenseFamily(
        "copyleft",
        (
            "CC BY-SA",
            "Creative Commons Attribution-ShareAlike",
            "Creative Commons Attribution Share Alike",
        ),
    ),
    "GPL": LicenseFamily(
        "copyleft",
        (
            "GNU General Public License",
            "General Public License",
            "GNU GPL",
            "GPL",
            "GPLv2",
            "GPLv3",
        ),
        _format_templates(
            "GNU General Public License",
            _FREE_SOFTWARE_TEMPLATE,
            _COPYLEFT_TEMPLATE,
            _RECEIVED_COPY_TEMPLATE,
        ),
    ),
    "ISC": LicenseFamily(
        "permissive",
        ("ISC License", "ISC"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with"
            " or without fee is hereby granted",
        ),
    ),
    "LGPL": LicenseFamily(
        "copyleft",
        (
            "GNU Lesser General Public License",
            "GNU Library General Public License",
            "Lesser General Public License",
            "GNU LGPL",
            "LGPL",
            "LGPLv3",
        ),
        _format_templates(
            "GNU Lesser General Public License",
            _FREE_SOFTWARE_TEMPLATE,
            _RECEIVED_COPY_TEMPLATE,
        ),
    ),
    "MIT": LicenseFamily(
        "permissive",
        ("MIT License", "Expat License", "MIT"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
            ' software and associated documentation files (the "Software"), to deal in the Software'
            " without restriction",
            "The above copyright notice and this permission notice shall be included in all copies"
            " or substantial portions of the Software.",
        ),
    ),
    "MPL": LicenseFamily(
        "copyleft",
        ("Mozilla Public License", "MPL"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "If a copy of the MPL was not distributed with this file, You can obtain one at",
        ),
    ),
    PROPRIETARY: LicenseFamily(
        "reserved",
        (),
        (
            "No part of this publication may be reproduced without prior written permission.",
            "Unauthorized copying of this file is strictly prohibited.",
        ),
    ),
    "public-domain": LicenseFamily(
        "public domain",
        ("CC0", "Creative Commons Zero", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work has been dedicated to the public domain.",
            "This work is in the public domain.",
        ),
    ),
}

# "All rights reserved" notices. Open licenses often start with one too.
RIGHTS_RESERVED_NOTICES = (
    "All rights reserved.",
    "Alle Rechte vorbehalten.",
    "Todos los derechos reservados.",
    "Tous droits réservés.",
)

# Phrases that indicate a grant when followed by a license name.
GRANT_PREFIXES = (
    "available under",
    "covered by",
    "distributed under",
    "governed by",
    "licensed under",
    "provided under",
    "published under",
    "released under",
    "subject to the terms of",
    "under the terms of",
    "lizenziert unter",
    "steht unter",
    "unter der Lizenz",
    "veröffentlicht unter",
    "selon les termes de",
    "sous la licence",
    "sous licence",
    "bajo la licencia",
    "bajo licencia",
    "bajo una licencia",
)
# Other grant indicators: field labels before ":" or "=", and suffixes after the license name.
LICENSE_FIELD_LABELS = ("SPDX-License-Identifier", "License", "Lizenz", "Licencia")
GRANT_SUFFIXES = ("licensed", "lizenziert")
# Negations that cancel a grant directly after them, and words allowed between names in a list.
NEGATIONS = (
    "not",
    "no longer",
    "never",
    "isn't",
    "aren't",
    "nicht",
    "pas",
    "no está",
    "no se",
)
LIST_WORDS = (
    "a and any clause either international later license only or the v version"
    " der oder und et la ou o y"
).split()

# Synthetic sentences that use licensing vocabulary but do not grant a license.
HARD_NEGATIVES = (
    "She lost her boating license under the seat.",
    "Researchers at MIT released a new study.",
    "The report was published under the name of a professor at MIT.",
    "The Apache helicopter was released under heavy fire.",
    "Restart the Apache server after you modify the source file.",
    "The general public has a right to know.",
    "All seats are reserved, and all rights of way are marked.",
    "The bar is licensed under state law.",
    "Please cc the manager, followed by the team.",
    "The House of Commons needs a creative answer.",
    "The rumour has been in the public eye, outside her domain.",
    "Mozilla made the browser available to the public.",
    "Permission to leave was granted without a fee.",
    "You may obtain a copy of the form free of charge.",
    "A hunting license is subject to the following conditions.",
)
