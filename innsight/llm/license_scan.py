"""Find licence notices in documents by comparing them with templates.

Texts and templates are reduced to lower-case words. A passage as long as a
template is compared with it by the Dice coefficient over word bigrams: twice
the common ones by the sum of both. Size bounds come first: a text or passage
with too few bigrams, or too few that the template has, can't reach the
threshold and is not compared. Of related licences the most similar template
decides, so that versions and variants need templates of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from innsight.llm.words import prepared, texts

MIN_DICE = 0.85


def _free_software(license: str, version: str) -> str:
    return ("This program is free software: you can redistribute it and/or modify it under the terms of "
            f"the GNU {license} as published by the Free Software Foundation, either version "
            f"{version} of the License, or (at your option) any later version.")


def _one_version(license: str, version: str) -> str:
    return ("This program is free software; you can redistribute it and/or modify it under the terms of "
            f"the GNU {license} version {version} as published by the Free Software Foundation.")


# Notices by which works commonly state their licence.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
        "to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        _free_software("General Public License", "3"),
        _one_version("General Public License", "3"),
    ],
    "GPL-2.0": [
        _free_software("General Public License", "2"),
        _one_version("General Public License", "2"),
    ],
    "LGPL-2.0": [_free_software("Library General Public License", "2")],
    "LGPL-2.1": [
        _free_software("Lesser General Public License", "2.1"),
        _one_version("Lesser General Public License", "2.1"),
    ],
    "LGPL-3.0": [
        _free_software("Lesser General Public License", "3"),
        _one_version("Lesser General Public License", "3"),
    ],
    "AGPL-3.0": [
        _free_software("Affero General Public License", "3"),
        _one_version("Affero General Public License", "3"),
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy "
        "of the MPL was not distributed with this file, You can obtain one at "
        "https://mozilla.org/MPL/2.0/.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "MPL-1.1": [
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the "
        '"License"); you may not use this file except in compliance with the License. You may obtain a '
        "copy of the License at http://www.mozilla.org/MPL/",
    ],
    "CC0-1.0": [
        "has waived all copyright and related or neighboring rights to",
        "have waived all copyright and related or neighboring rights to",
        "dedicated to the public domain under CC0",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE "
        "file.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this permission "
        "notice appear in all copies.",
    ],
    "CC-BY-4.0": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
    ],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
}

# Names that stand in short statements, such as "licensed under the MIT License".
# Those without a version are used where a text gives none.
NAMES = {
    "Apache": ["Apache License"],
    "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0", "Apache 2.0 License",
                   "Apache-2.0", "Apache License v2.0", "Apache Software License 2.0"],
    "MIT": ["MIT License", "MIT"],
    "BSD": ["BSD License", "BSD-3-Clause", "BSD-2-Clause", "BSD 3-Clause License",
            "BSD 2-Clause License", "3-Clause BSD License", "2-Clause BSD License",
            "New BSD License", "Modified BSD License", "Simplified BSD License"],
    "ISC": ["ISC License", "ISC"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0",
                "Mozilla Public License, v. 2.0", "MPL 2.0"],
    "MPL": ["Mozilla Public License", "MPL"],
    "MPL-1.1": ["Mozilla Public License 1.1", "Mozilla Public License, version 1.1", "MPL 1.1"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons CC0 1.0 Universal",
                "Creative Commons Zero", "Creative Commons CC0"],
}
for _short, _long, _versions in [("GPL", "General Public License", ["1.0", "2.0", "3.0"]),
                                 ("LGPL", "Lesser General Public License", ["2.0", "2.1", "3.0"]),
                                 ("AGPL", "Affero General Public License", ["1.0", "3.0"])]:
    NAMES[_short] = [f"GNU {_long}", f"GNU {_short}", _short]
    for _version in _versions:
        NAMES[f"{_short}-{_version}"] = [
            f"{name}{mark}{v}" for v in {_version: 0, _version.removesuffix(".0"): 0}
            for name in (f"GNU {_long}", f"GNU {_short}", _short)
            for mark in (" ", " version ", " v", *["v"] * (name != f"GNU {_long}"))]
for _short, _long in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"),
                      ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                      ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                      ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]:
    NAMES[f"CC-{_short}"] = [f"CC {_short}", f"Creative Commons {_long}",
                             f"Creative Commons {_long} License"]
    for _version, _region in [("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"),
                              ("2.0", "Generic")]:
        NAMES[f"CC-{_short}-{_version}"] = [
            f"CC {_short} {_version}", f"Creative Commons {_long} {_version}",
            f"Creative Commons {_long} {_version} License",
            f"Creative Commons {_long} {_version} {_region} License"]

STATEMENTS = ["Licensed under {}", "Licensed under the {}", "Licensed under a {}", "Released under {}",
              "Released under the {}", "under the {}", "under the terms of the {}",
              "SPDX-License-Identifier: {}"]


def _statements(name: str) -> list[str]:
    """A single word, such as MIT, needs more than "under the" to be a licence."""
    return [s.format(name) for s in STATEMENTS if " " in name or not s.startswith("under")]


TEMPLATES = {license: [*NOTICES.get(license, []),
                       *[s for name in NAMES.get(license, []) for s in _statements(name)]]
             for license in {**NOTICES, **NAMES}}

_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128
                else 32 for b in range(256))


class Templates:
    """Word bigrams of each template, over ids of the words they use."""

    def __init__(self, templates: dict[str, list[str]]):
        self.words: dict[bytes, int] = {}
        rows = [(name, [self.words.setdefault(w, len(self.words) + 1)
                        for w in text.encode().translate(_NORMAL).split()])
                for name, notices in templates.items() for text in notices]
        self.base = len(self.words) + 1
        # Names that others continue, as GPL-3.0 does GPL.
        self.general = {a for a in templates if any(b.startswith(f"{a}-") for b in templates)}
        self.rows = [(name, len(ids), np.unique(self.pairs(np.array(ids))))
                     for name, ids in rows if len(ids) > 1]
        self.all_pairs = np.unique(np.concatenate([own for _, _, own in self.rows]))
        self.holders = np.stack([np.isin(self.all_pairs, own) for _, _, own in self.rows], axis=1)
        self.sizes = self.holders.sum(axis=0)

    def pairs(self, ids: np.ndarray) -> np.ndarray:
        """A number for each two neighbouring words; 0 if a template lacks one."""
        return np.where((ids[:-1] > 0) & (ids[1:] > 0), ids[:-1] * self.base + ids[1:], 0)

    def matches(self, words: list[bytes], min_dice: float) -> list[dict]:
        """The best passage for each place that reaches ``min_dice``."""
        known = self.words.get
        ids = np.fromiter([known(w, 0) for w in words], np.int64, len(words))
        pairs = self.pairs(ids)
        if not pairs.any():
            return []
        present = np.unique(pairs)
        places = np.minimum(np.searchsorted(self.all_pairs, present), len(self.all_pairs) - 1)
        common = self.holders[places[self.all_pairs[places] == present]].sum(axis=0)
        # Dice is at most 2 common / (common + own), so this many must be common.
        needed = min_dice * self.sizes / (2 - min_dice)
        found = []
        for i in np.flatnonzero(common >= needed).tolist():
            (name, size, own), least = self.rows[i], needed[i]
            width = min(size - 1, len(pairs))
            total = np.concatenate([[0], np.cumsum(np.isin(pairs, own))])
            for start in np.flatnonzero(total[width:] - total[:-width] >= least).tolist():
                # Words that no template has make bigrams that are all different.
                passage = pairs[start:start + width]
                kinds = len(np.unique(passage[passage > 0])) + int((passage == 0).sum())
                dice = 2 * len(np.intersect1d(passage, own)) / (kinds + len(own))
                if dice >= min_dice:
                    found.append({"license": name, "dice": dice, "start": start,
                                  "end": start + width + 1})
        best: list[dict] = []
        for match in sorted(found, key=lambda m: (m["license"] in self.general, -m["dice"],
                                                    m["start"] - m["end"], m["start"])):
            if all(match["end"] <= b["start"] or match["start"] >= b["end"] for b in best):
                best.append(match)
        return sorted(best, key=lambda m: m["start"])


def licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None,
             min_dice: float = MIN_DICE) -> DataFrame:
    """Every row of ``docs``, without its text, with the licence notices in it.

    ``notices`` lists name, Dice coefficient and word positions of each notice,
    in order and without overlap; of overlapping ones the most similar stays,
    then the longest, then the first, but a name such as GPL gives way to one that
    says more, such as GPL-3.0. ``n_notices`` counts them. Columns of
    those names are replaced. NULL and empty texts have none. ``templates`` maps
    names to notices and is sent to every task whole.
    """
    shared = docs.sparkSession.sparkContext.broadcast([templates or TEMPLATES])
    docs = docs.drop("notices", "n_notices")
    others = [c for c in docs.columns if c != "text"]
    match = pa.struct([("license", pa.string()), ("dice", pa.float64()), ("start", pa.int32()),
                       ("end", pa.int32())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = prepared(shared, Templates)
        for batch in batches:
            found = [known.matches(t.translate(_NORMAL).split(), min_dice)
                     for t in texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in others], pa.array(found, pa.list_(match)),
                 pa.array([len(f) for f in found], pa.int64())],
                names=[*others, "notices", "n_notices"])
    schema = docs.select(*others).schema
    for field in docs.sparkSession.createDataFrame(
            [], "notices array<struct<license:string,dice:double,start:int,end:int>>, "
                "n_notices long").schema:
        schema = schema.add(field)
    return docs.mapInArrow(scan, schema)
