"""Allocate exact block quotas to shards using a tree of multivariate hypergeometric draws.

The root holds every source's quota and all shards. Each node assigns half of its shards, and the
number of blocks they must hold, to its left child; the sources of those blocks are sampled without
replacement. The leaves then have exactly the same distribution as the shards of a uniform shuffle
of all blocks, although only counts are processed. Everything runs as SQL expressions seeded by
hashes.

Each node's draw uses a second tree, which bisects its sources down to single sources. The time per
node is therefore linear in its number of sources.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelward.operators.ordering import exclusive_prefix_sum
from modelward.workspace import get_shuffle_partitions

# Beyond this many standard deviations from the mean, the tail mass is below double precision.
_TAIL_CUTOFF = 10
# Repartition the nodes after these tree levels.
_REPARTITION_LEVELS = (1, 3, 6, 10, 15, 20)


def allocate_blocks_to_shards(
    quotas: DataFrame, n_blocks: int, n_shards: int, seed: int = 0
) -> DataFrame:
    """Return ``shard, source_number, first, n``: the range of each source's blocks in each shard.

    ``quotas`` has ``source_number, quota``, one row for each of a bounded number of sources, and
    the quotas sum to ``n_blocks``. Shard sizes differ by at most one block, and the ranges
    ``first .. first + n - 1`` are disjoint and cover each quota.
    """
    quota_offset = exclusive_prefix_sum("quota", Window.orderBy("source_number"))
    shares_sql = "sort_array(collect_list(struct(source_number, 0L AS first, before, quota AS n)))"
    sources = quotas.filter("quota > 0").withColumn("before", quota_offset)
    nodes = sources.selectExpr(
        "0L AS low", f"{n_shards}L AS high", f"{shares_sql} AS shares"
    )
    for level in range((n_shards - 1).bit_length()):
        if level in _REPARTITION_LEVELS:
            n_partitions = min(2**level, get_shuffle_partitions(quotas.sparkSession))
            partition_id = F.expr(
                f"int((low + high) * {n_partitions} div {2 * n_shards})"
            )
            nodes = nodes.repartitionById(n_partitions, partition_id)
        nodes = _split_nodes(nodes, n_blocks, n_shards, seed)
    return nodes.selectExpr("low AS shard", "inline(shares)")


def sample_hypergeometric_sql(
    total: str, successes: str, draws: str, uniform: str
) -> str:
    """Build SQL that samples the number of successes in ``draws`` draws without replacement.

    The population has ``total`` items, of which ``successes`` are successes. The CDF is inverted at
    ``uniform``, computing each probability from the previous one by a recurrence.
    """
    total, successes, draws, uniform = (
        f"({value})" for value in (total, successes, draws, uniform)
    )
    mean = f"(double({draws}) * {successes} / {total})"
    margin = (
        f"({_TAIL_CUTOFF} * (sqrt({mean} * ({total} - {successes}) / {total}) + 2))"
    )
    lower_bound = (
        f"greatest(0L, {draws} + {successes} - {total}, bigint({mean} - {margin}))"
    )
    upper_bound = f"least({draws}, {successes}, bigint({mean} + {margin}))"
    pmf_ratio = f"({successes} - k) / (k + 1) * ({draws} - k) / ({total} - {successes} - {draws} + k + 1)"

    def scan_cdf_sql(target_mass: str, field: str) -> str:
        return f"""aggregate(
            sequence({lower_bound}, {upper_bound}),
            named_struct('goal', {target_mass}, 'term', 1D, 'mass', 0D, 'value', {lower_bound}),
            (sum, k) -> named_struct(
                'goal', sum.goal,
                'term', sum.term * {pmf_ratio},
                'mass', sum.mass + sum.term,
                'value', if(sum.mass <= sum.goal, k, sum.value))
        ).{field}"""

    return scan_cdf_sql(f"{uniform} * {scan_cdf_sql('0D', 'mass')}", "value")


def _split_nodes(
    nodes: DataFrame, n_blocks: int, n_shards: int, seed: int
) -> DataFrame:
    """Split each node, covering shards ``low .. high - 1``, into its children; leaves pass through.

    Each element of a node's ``shares`` holds ``n`` blocks of one source, and ``before`` is the
    number of blocks from the preceding sources.
    """

    def child_sql(low: str, high: str, first: str, before: str, n: str) -> str:
        share = (
            f"struct(s.source_number, {first} AS first, {before} AS before, {n} AS n)"
        )
        shares = f"filter(zip_with(shares, lefts, (s, went) -> {share}), s -> s.n > 0)"
        return f"named_struct('low', {low}, 'high', {high}, 'shares', {shares})"

    left = child_sql("low", "middle", "s.first", "went.before", "went.n")
    right = child_sql(
        "middle", "high", "s.first + went.n", "s.before - went.before", "s.n - went.n"
    )
    n_left_blocks = (
        f"middle * {n_blocks} div {n_shards} - low * {n_blocks} div {n_shards}"
    )
    with_midpoint = nodes.withColumn("middle", F.expr("(low + high) div 2"))
    sampled = with_midpoint.withColumn(
        "lefts", F.expr(_sample_shares_sql(n_left_blocks, seed))
    )
    children = sampled.selectExpr(f"inline(array({left}, {right}))")
    return children.filter("size(shares) > 0")


def _sample_shares_sql(sample_size: str, seed: int) -> str:
    """Build SQL that samples ``sample_size`` blocks from a node's shares.

    For each share, it returns the sampled count ``n`` and its exclusive prefix sum ``before``. Each
    range of shares ``start .. stop - 1`` splits its count between its halves with one draw.
    """

    def range_sql(start: str, stop: str, before: str, n: str) -> str:
        return f"named_struct('start', {start}, 'stop', {stop}, 'before', {before}, 'n', {n})"

    midpoint = "shiftright(run.start + run.stop, 1)"
    last_share = "shares[run.stop - 1]"
    draw_params = f"""named_struct(
        'total', {last_share}.before + {last_share}.n - shares[run.start].before,
        'marked', shares[{midpoint}].before - shares[run.start].before,
        'uniform', xxhash64({seed}, low, high, shares[{midpoint}].source_number) / pow(2, 64) + 0.5)"""
    draw = sample_hypergeometric_sql("urn.total", "urn.marked", "run.n", "urn.uniform")
    lower = range_sql("run.start", midpoint, "run.before", "drawn")
    upper = range_sql(midpoint, "run.stop", "run.before + drawn", "run.n - drawn")
    halves = f"transform(transform(array({draw_params}), urn -> {draw}), drawn -> array({lower}, {upper}))"
    return f"""aggregate(
        array_repeat(0, int(ceil(log2(size(shares))))),
        array({range_sql("0", "size(shares)", "0L", sample_size)}),
        (runs, level) -> flatten(
            transform(runs, run -> if(run.stop - run.start = 1, array(run), {halves}[0]))))"""
