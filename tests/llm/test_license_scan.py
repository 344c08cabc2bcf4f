from strata.llm.license_scan import UNKNOWN, find_licenses


def test_notices_among_ordinary_text(documents):
    plain = [f"the river ran past house {i} and on to the sea\nwords of another day {i * 7}" for i in range(120)]
    texts = plain + ["first line\nReleased under the MIT License.", "Licensed under the Apache License, Version 2.0.",
                     "This file is licensed under the terms of the Example Public License agreement.",
                     None, "", "LICENSED UNDER CC BY-NC 4.0", "long " * 30_000]
    found = {(r.doc_id, r.paragraph): r.family for r in find_licenses(documents(texts)).collect()}
    assert found == {(120, 1): "MIT", (121, 0): "Apache-2.0", (122, 0): UNKNOWN, (125, 0): "CC-BY-NC"}


def test_short_notice_of_reserved_rights(documents):
    plain = [f"all the rights of way past house {i} were reserved for boats\nwords of another day {i * 7}" for i in range(120)]
    found = find_licenses(documents(plain + ["first line\nAll rights reserved."] * 20)).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == {(i, 1, UNKNOWN) for i in range(120, 140)}


def test_notices_wrapped_over_lines(documents):
    plain = [f"the river ran past house {i} and on to the sea\nwords of another day {i * 7}" for i in range(120)]
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\n"
           "of this software and associated documentation files (the \"Software\"), to deal\n"
           "in the Software without restriction, including without limitation the rights")
    gpl = ("# This program is free software: you can redistribute it and/or modify\n"
           "# it under the terms of the GNU General Public License as published by\n"
           "# the Free Software Foundation, either version 3 of the License, or")
    texts = [*plain, mit, f"a day at the sea\n\n{gpl}", "first line\nReleased under the MIT License.\nlast line"]
    found = sorted((r.doc_id, r.paragraph, r.family) for r in find_licenses(documents(texts)).collect())
    assert found == [(120, 0, "MIT"), (121, 2, "GPL"), (122, 1, "MIT")]


def test_notices_do_not_depend_on_the_ids(spark):
    texts = [f"the river ran past house {i} and on to the sea" for i in range(60)]
    notices = ["All rights reserved.", "Released under the MIT License.",
               "This file is licensed under the terms of the Example Public License agreement."]
    for ids in (range(0, 126, 2), range(1, 127, 2)):
        rows = list(zip(ids, texts + notices))
        found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
        assert sorted((r.doc_id, r.family) for r in found.collect()) == [
            (ids[60], UNKNOWN), (ids[61], "MIT"), (ids[62], UNKNOWN)]
    for doc_id in (4, 5):
        alone = find_licenses(spark.createDataFrame([(doc_id, notices[1])], "doc_id long, text string"))
        assert [r.family for r in alone.collect()] == ["MIT"]
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
