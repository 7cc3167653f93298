"""Non-model results must not depend on how the input is partitioned."""

from tessera.operators import interactions as inter
from tessera.operators import linkage as lk
from tessera.operators import profiling as prof
from tessera.operators import topics
from tessera.operators.profiling import frequent_values
from tessera.operators.sampling import ordered_index, split_parts
from tessera.sources import pairs as pair_src
from tessera.sources import plays as play_src
from tessera.sources.citations import read_xml_records
from tessera.tables import read_table


def _value(v):
    if isinstance(v, float):
        return float(f"{v:.12g}")
    if isinstance(v, list):
        return tuple(_value(x) for x in v)
    return v


def _rows(df):
    """Rows with floats to 12 significant digits: sums may differ in the last
    bits when partial results are added in another order."""
    return sorted(tuple(_value(v) for v in r) for r in df.collect())


def _same_for_layouts(df, fn):
    assert _rows(fn(df.coalesce(1))) == _rows(fn(df.repartition(7)))


def test_linkage_reports(spark, odd):
    lines = read_table(spark, odd, "pair_lines")
    _same_for_layouts(lines, lambda d: prof.column_stats(pair_src.parse_pairs(d), pair_src.SCORE_COLUMNS))
    _same_for_layouts(lines, lambda d: lk.cutoff_precision_recall(lk.match_scores(pair_src.parse_pairs(d))))


def test_interactions_and_index(spark, odd):
    plays = read_table(spark, odd, "user_plays")
    aliases = play_src.parse_aliases(read_table(spark, odd, "alias_lines"))
    _same_for_layouts(plays, lambda d: inter.item_popularity(play_src.canonical_interactions(d, aliases)))
    _same_for_layouts(plays, lambda d: split_parts(d, ["user_id", "item_id"], [0.9, 0.1], ["a", "b"], 3))
    _same_for_layouts(plays, lambda d: ordered_index(d, "user_id"))


def test_index_is_dense_ascending_rank(spark, odd):
    plays = read_table(spark, odd, "user_plays")
    idx = sorted((r.user_id, r.idx) for r in ordered_index(plays, "user_id").collect())
    assert [i for _, i in idx] == list(range(len(idx)))


def test_frequent_values_and_topics(spark, odd):
    rows = read_table(spark, odd, "net_connections")
    _same_for_layouts(rows, lambda d: frequent_values(d, "label"))
    files = read_table(spark, odd, "citation_files")
    _same_for_layouts(files, lambda d: topics.major_topic_counts(topics.major_topics(read_xml_records(d))))
