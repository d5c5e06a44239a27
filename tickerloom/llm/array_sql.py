"""SQL expression builders for per-row array operations with near-linear cost on long texts."""


def let(name: str, value: str, body: str) -> str:
    """Return SQL for ``body`` with ``name`` bound to ``value``, which is evaluated once.

    A column alias is not enough: Spark may inline it into a lambda and evaluate it per element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def index_range(count: str) -> str:
    """Return SQL for the indices 0 to ``count`` - 1 (empty if ``count`` is not positive)."""
    return f"IF({count} > 0, sequence(0, {count} - 1), array())"


def prefix_scan(array_expr: str, combine: str = "{} + {}") -> str:
    """Return SQL for a Hillis-Steele prefix scan of non-negative numbers (a sum by default)."""
    previous = "coalesce(get(_totals, _at - shiftleft(1, _pass)), 0)"
    step = f"transform(_totals, (_total, _at) -> {combine.format('_total', previous)})"
    passes = "sequence(0, CAST(log2(size(_numbers) + 1) AS INT))"
    return let(
        "_numbers",
        array_expr,
        f"aggregate({passes}, _numbers, (_totals, _pass) -> {step})",
    )
