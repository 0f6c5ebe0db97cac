"""Notice templates for common licenses, labelled with lowercase SPDX identifiers."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """The standard text of a license notice and the key phrases required for a match."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


# Full name and versions of each GNU license family.
_GNU = {
    "gpl": ("GNU General Public License", ("2", "3")),
    "lgpl": ("GNU Lesser General Public License", ("2.1", "3")),
    "agpl": ("GNU Affero General Public License", ("3",)),
}

# Full name for each Creative Commons license code.
_CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES = (
    *(
        LicenseTemplate(
            f"{family}-{float(version)}", text, (name, f"version {version}")
        )
        for family, (name, versions) in _GNU.items()
        for version in versions
        for text in (
            f"licensed under the {name}, version {version}",
            f"under the terms of the {name} as published by the Free Software Foundation, "
            f"either version {version} of the License",
        )
    ),
    *(
        LicenseTemplate(f"cc-{code}-{version}", name, (name,))
        for code, conditions in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
        for name in (f"CC {code} {version}", f"Creative Commons {conditions} {version}")
    ),
    LicenseTemplate("cc0-1.0", "CC0 1.0 Universal", ("CC0",)),
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    LicenseTemplate("mit", "under the MIT License", ("MIT License",)),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "bsd-3-clause",
        "may be used to endorse or promote products derived from this software without specific "
        "prior written permission",
        ("endorse or promote",),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee",),
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "epl-2.0",
        "made available under the terms of the Eclipse Public License 2.0",
        ("Eclipse Public License", "2.0"),
    ),
    LicenseTemplate(
        "bsl-1.0",
        "Distributed under the Boost Software License, Version 1.0",
        ("Boost Software License",),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered", "public domain"),
    ),
    LicenseTemplate(
        "all-rights-reserved", "All rights reserved", ("all rights reserved",)
    ),
)
