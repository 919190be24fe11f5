"""Properties of the merge over generated shards."""

import gzip
import os
import tempfile
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from csvstitch.plans.merge import merge_csv

H = "k,v"
LINE = st.one_of(
    st.sampled_from([H, " k,v ", "K,V", "", " ", "a,1", "b,2", '"x', 'y"', "a\rb"]),
    st.text(alphabet="ab,\" \t　", max_size=6),
)


def _merge(spark, shards):
    d = tempfile.mkdtemp(prefix="csvstitch-prop-")
    for i, lines in enumerate(shards):
        with open(os.path.join(d, f"s{i:02d}.csv.gz"), "wb") as f:
            f.write(gzip.compress("".join(x + "\n" for x in lines).encode("utf-8"), mtime=0))
    out = merge_csv(spark, f"{d}/*.csv.gz", os.path.join(d, "out", "m"), header=H)
    with gzip.open(out, "rb") as f:
        text = f.read().decode("utf-8")
    return text[:-1].split("\n")


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(LINE, max_size=30), st.lists(st.integers(0, 30), max_size=4))
def test_resharding_keeps_the_body(spark, lines, cuts):
    edges = sorted({0, len(lines), *(c % (len(lines) + 1) for c in cuts)})
    resharded = [lines[a:b] for a, b in zip(edges, edges[1:])] or [[]]
    one = _merge(spark, [lines])
    many = _merge(spark, resharded)
    assert one[0] == many[0] == H
    assert Counter(one[1:]) == Counter(many[1:])
    kept = [x for x in lines if x.strip() != H]
    assert Counter(one[1:]) == Counter(kept)
