"""The manifest against a tree built by plain recursion, over several blocks and levels of blocks."""

from __future__ import annotations

import hashlib

import pytest

from crossbar.llm import merkle_manifest as mm


def h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes):
    """The root, and for each node its siblings level by level as (before, after)."""
    paths, spots = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(spots):
            low = at // 3 * 3
            paths[i].append(("".join(nodes[low:at]), "".join(nodes[at + 1 : low + 3])))
            spots[i] = at // 3
        nodes = [h("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def expected(rows):
    groups = {}
    for group, id_, leaf, changed in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(group, []).append((id_, leaf, changed))
    tops = {g: climb([leaf for _, leaf, _ in members]) for g, members in groups.items()}
    root, ends = climb([top for top, _ in tops.values()])
    out = []
    for (group, members), end in zip(groups.items(), ends):
        for (id_, leaf, changed), path in zip(members, tops[group][1]):
            node = changed or leaf
            for before, after in path + end:
                node = h(before + node + after)
            out.append((id_, leaf, tops[group][0], root, h("".join(b + a for b, a in path + end)), node))
    return out


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_versions_match_a_plain_tree(spark, levels):
    sizes = {"hot": 100, "b": 1, None: 4, "é": 9, "c": 10, "": 2}
    rows = [(g, i * 7 % 101, h(f"{g}{i}"), h(f"x{i}") if i % 3 == 0 else None) for g, n in sizes.items() for i in range(n)]
    rows += [("c", None, h("no id"), None), ("c", 0, h("same id again"), None)]
    df = spark.createDataFrame(rows, "source string, doc_id long, leaf string, changed string")
    got = mm.tree_versions(df, "source", "doc_id", "leaf", "changed", keep_nodes=True, block_levels=levels)
    plain = got.select("id", "leaf", "group_root", "root", "proof", "version_root").collect()
    assert sorted(map(repr, map(tuple, plain))) == sorted(map(repr, expected(rows)))
    for row in got.where("version is not null").collect():
        assert row["version"][-1] == row["version_root"] != row["root"]


def test_row_digest(spark):
    df = spark.createDataFrame([(7, None, "aé\n")], "doc_id long, lang string, text string")
    assert df.select(mm.row_digest(df.columns)).first()[0] == h("1:7-4:aé\n")


def test_one_row_and_no_rows(spark):
    schema = "source string, doc_id long, leaf string, changed string"
    one = mm.tree_versions(spark.createDataFrame([(None, 1, "a", None)], schema), "source", "doc_id", "leaf", "changed").collect()
    assert [tuple(r) for r in one] == [(1, "a", "a", "a", h(""), "a")]
    assert mm.tree_versions(spark.createDataFrame([], schema), "source", "doc_id", "leaf", "changed").count() == 0
