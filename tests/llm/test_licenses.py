"""Licences inside longer texts, and licences whose texts are much alike. The texts around them are made up for the tests."""

from framewise.llm import licenses


def found(spark, *texts):
    rows = licenses.licensed(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [{r.license for r in rows if r.doc_id == i} for i in range(len(texts))]


def test_notices_inside_lines_and_wrapped_before_code(spark):
    apache = next(t for name, t in licenses.TEMPLATES if name == "Apache-2.0" and len(t) > 200).split()
    wrapped = "\n".join("# " + " ".join(apache[i:i + 9]) for i in range(0, len(apache), 9))
    code = "\n".join(f"value_{i} = compute(value_{i - 1}, {i})" for i in range(1, 60))
    line = "Copyright 2020 Some Person and others. Licensed under the MIT License. See the project page for more about how to take part in it."
    assert found(spark, line, f"import os\n{wrapped}\n{code}", "see the licence of the project under the link", "Licensed under\n", "the MIT License") == [{"MIT"}, {"Apache-2.0"}, set(), set(), set()]


def test_versions_and_variants_are_told_apart(spark):
    gnu = ("{0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1}General Public License as published by the Free Software Foundation; "
           "either version {2} of the License, or (at your option) any later version.")
    kinds = {"GPL-2.0": ("", "2"), "GPL-3.0": ("", "3"), "LGPL-2.1": ("Lesser ", "2.1"), "LGPL-3.0": ("Lesser ", "3"), "AGPL-3.0": ("Affero ", "3")}
    assert found(spark, *(gnu.format("This program", *k) for k in kinds.values())) == [{k} for k in kinds]
    head = "Copyright (c) 2020, Some Person\n\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n\n"
    two = ("1. Redistributions of source code must retain the above copyright notice, this\n   list of conditions and the following disclaimer.\n\n2. Redistributions in binary form must reproduce the above copyright notice,\n"
           "   this list of conditions and the following disclaimer in the documentation\n   and/or other materials provided with the distribution.\n\n")
    three = ("3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or promote products derived from\n   this software without specific prior written permission.\n\n")
    end = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\"\nAND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED."
    assert found(spark, head + two + end, head + two + three + end) == [{"BSD-2-Clause"}, {"BSD-3-Clause"}]


def test_creative_commons_terms_and_versions_are_told_apart(spark):
    long = "Photo by Some Person. This work is licensed under a Creative Commons {} License. More photos follow."
    texts = {"Attribution-NoDerivatives 4.0 International": "CC-BY-ND-4.0", "Attribution 3.0 Unported": "CC-BY-3.0", "Attribution 3.0": "CC-BY-3.0", "Attribution 4.0 International": "CC-BY-4.0",
             "Attribution-NonCommercial-ShareAlike 4.0 International": "CC-BY-NC-SA-4.0", "Attribution-NonCommercial-NoDerivs 2.5 Generic": "CC-BY-NC-ND-2.5", "Attribution-ShareAlike 4.0 International": "CC-BY-SA-4.0"}
    assert found(spark, *map(long.format, texts)) == [{name} for name in texts.values()]
    assert found(spark, "Licensed under CC BY-NC-ND 4.0.", "licensed under CC-BY-SA 3.0, see below") == [{"CC-BY-NC-ND-4.0"}, {"CC-BY-SA-3.0"}]
