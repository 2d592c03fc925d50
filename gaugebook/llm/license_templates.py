"""Standard templates for licence detection: short notices and the opening sentences of licence grants."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
# Other licences contain the text of these, so they apply only if nothing else matches. The last has lowest priority.
CONTAINED_IN_OTHERS = ("BSD-2-Clause", ALL_RIGHTS_RESERVED)

# Maps SPDX identifiers to the licence names used in notices.
LICENSE_NAMES = {
    "AGPL-3.0": ("the GNU Affero General Public License, version 3", "the AGPL v3"),
    "Apache-2.0": ("the Apache License, Version 2.0",),
    "BSD-2-Clause": ("the BSD 2-Clause Simplified License",),
    "BSD-3-Clause": ("the BSD 3-Clause New or Revised License",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-ND-4.0": (
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 License",
    ),
    "CC-BY-NC-SA-4.0": (
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("the Creative Commons CC0 1.0 Universal public domain dedication",),
    "EPL-2.0": ("the Eclipse Public License 2.0",),
    "GFDL-1.3": ("the GNU Free Documentation License, Version 1.3",),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GPL v2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GPL v3"),
    "ISC": ("the ISC License",),
    "LGPL-2.0": ("the GNU Library General Public License, version 2",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "the LGPL v3"),
    "MIT": ("the MIT License",),
    "MPL-1.1": ("the Mozilla Public License Version 1.1",),
    "MPL-2.0": (
        "the Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
    ),
    "Unlicense": ("the Unlicense",),
}
# Notice format strings, filled in with a licence name.
NOTICE_FORMATS = (
    "{}",
    "Licensed under {}",
    "Released under {}",
    "This work is licensed under {}",
)

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
    "License as published by the Free Software Foundation, either version {} of the License, or (at your option) any "
    "later version."
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice. "
    "Redistributions in binary form must reproduce the above copyright notice."
)
# Excerpts from the licence texts and their recommended file headers.
PASSAGES = (
    ("AGPL-3.0", _GNU_HEADER.format("Affero General", "3")),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    ("BSD-2-Clause", _BSD_GRANT),
    (
        "BSD-3-Clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ),
    ("GPL-1.0", _GNU_HEADER.format("General", "1")),
    ("GPL-2.0", _GNU_HEADER.format("General", "2")),
    ("GPL-3.0", _GNU_HEADER.format("General", "3")),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "LGPL-2.0",
        _GNU_HEADER.format("Library General", "2").replace("program", "library"),
    ),
    (
        "LGPL-2.1",
        _GNU_HEADER.format("Lesser General", "2.1").replace("program", "library"),
    ),
    ("LGPL-3.0", _GNU_HEADER.format("Lesser General", "3")),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    (ALL_RIGHTS_RESERVED, "All rights reserved."),
)


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as ``license`` and ``text`` rows. Callers can add more, e.g. full licence texts."""
    names = [(spdx, name) for spdx, names in LICENSE_NAMES.items() for name in names]
    templates = [
        *((spdx, fmt.format(name)) for spdx, name in names for fmt in NOTICE_FORMATS),
        *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in LICENSE_NAMES),
        *PASSAGES,
    ]
    # Build the rows in the JVM from a single JSON literal, so executors need no Python workers.
    templates_json = F.lit(
        json.dumps([{"license": spdx, "text": text} for spdx, text in templates])
    )
    parsed = F.from_json(templates_json, "array<struct<license: string, text: string>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
