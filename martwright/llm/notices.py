"""Default licence notices for the licence scanner."""

from __future__ import annotations

from typing import NamedTuple


class Notice(NamedTuple):
    """Reference text for a licence, with the key phrases that must match exactly."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


def make_phrase_notice(label: str, phrase: str) -> Notice:
    """Create a notice consisting of a single key phrase."""
    return Notice(label, phrase, (phrase,))


# Licence names that label a file when they appear anywhere in its text.
MENTIONS = (
    make_phrase_notice("mit", "MIT License"),
    make_phrase_notice("apache", "Apache License"),
    make_phrase_notice("gpl", "General Public License"),
)

_GNU_GRANT = (
    "you can redistribute it and/or modify it under the terms of the {name} as published by the "
    "Free Software Foundation, either version {version} of the License"
)
_GNU_LICENCES = (
    ("gpl-2.0", "GNU General Public License", "2"),
    ("gpl-3.0", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
    ("agpl-3.0", "GNU Affero General Public License", "3"),
)
_CREATIVE_COMMONS_LICENCES = (
    ("by", "Attribution"),
    ("by-sa", "Attribution-ShareAlike"),
    ("by-nd", "Attribution-NoDerivatives"),
    ("by-nc", "Attribution-NonCommercial"),
    ("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
)

# Opening text of the standard public licence headers, plus their common one-line forms.
NOTICES = (
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("free of charge", "without restriction"),
    ),
    Notice(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    Notice(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Notice(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("public domain",),
    ),
    make_phrase_notice("cc0-1.0", "CC0 1.0"),
    make_phrase_notice("all-rights-reserved", "All rights reserved"),
    *(
        Notice(
            label,
            template.format(name=name, version=version),
            (name, f"version {version}"),
        )
        for label, name, version in _GNU_LICENCES
        for template in (_GNU_GRANT, "licensed under the {name}, version {version}")
    ),
    *(
        Notice(f"cc-{code}-4.0", f"Licensed under {name}", (name,))
        for code, terms in _CREATIVE_COMMONS_LICENCES
        for name in (f"CC {code} 4.0", f"Creative Commons {terms} 4.0")
    ),
)
