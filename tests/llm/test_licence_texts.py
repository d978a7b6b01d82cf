"""Licences named by titles, identifiers, wrapped headers and licence texts."""

from __future__ import annotations

from quadro.llm.license_scan import scan_licences


def test_headers_and_licence_files_are_compared_whole(spark):
    # made-up files with the wording of real licences
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction, including without limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software, and to permit persons to whom the Software is\nfurnished to do so, subject to the following conditions:"
    apache = "# Copyright 2020 Jane Doe\n#\n# Licensed under the Apache License, Version 2.0\n# (the \"License\"); you may not use this file except in\n# compliance with the License. You may obtain a copy\n# of the License at\n#\n#     http://www.apache.org/licenses/LICENSE-2.0\nimport os\n"
    files = [
        (1, "a/x.c", "// SPDX-License-Identifier: MIT\nint x;", "MIT"),
        (2, "b/LICENSE", "MIT License\n\nCopyright (c) 2020 Jane Doe", "MIT"),
        (3, "c/COPYING", "          GNU GENERAL PUBLIC LICENSE\n             Version 3, 29 June 2007\n\n Everyone may copy this license.", "GPL-3.0"),
        (4, "d/x.txt", "Copyright (c) 2020, Jane Doe. All rights reserved.", "Proprietary"),
        (5, "e/LICENSE", f"Copyright (c) 2020 Jane Doe\n\n{grant}", "MIT"),
        (6, "e/deep/y.py", "x = 1", "MIT"),
        (7, "f/z.py", apache, "Apache-2.0"),
        (8, "g/x.c", "/* SPDX-License-Identifier: GPL-2.0-or-later */", "GPL-2.0"),
        (9, "h/x.c", "// SPDX-License-Identifier: ISC", None),
        (10, "i/x.txt", "You need a driving license to rent a car here.", None),
        (11, "j/COPYING", "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007", "AGPL-3.0"),
    ]
    frame = spark.createDataFrame([f[:3] for f in files], "file_id long, path string, text string")
    assert {r.file_id: r.licence for r in scan_licences(frame).collect()} == {f[0]: f[3] for f in files}
