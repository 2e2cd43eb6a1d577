"""Array expressions that walk one trace's call tree without leaving the row.

A valid trace holds n spans whose node ids (``order``) are exactly 2..n+1, so
after sorting by order the span with id k sits at index k - 2 and a parent
lookup is a constant-time ``get``.  Ids 0 and 1 are the virtual root and entry
point and end every walk.

Walks use pointer jumping: every round each node's pointer skips to its
pointer's pointer, so ceil(log2(n + 1)) + 1 rounds reach the top from any
depth.  A trace of n spans costs O(n log n) work instead of the O(n^2) of a
nested scan, which matters for traces of a thousand spans and more.  Child
totals use one sort and a parallel prefix sum, also O(n log n).

All functions return SQL expression text over array expressions given as
text, so callers can embed them in larger ``F.expr`` strings.
"""

from __future__ import annotations


def rounds(n: str) -> str:
    """Number of pointer-jumping rounds that covers any chain in n nodes."""
    return f"(cast(ceil(log2(({n}) + 1)) as int) + 1)"


def ancestor_walk(parents: str) -> str:
    """Walk every node to the top.

    ``parents`` is the array of parent ids by node index (ids above n + 1
    must already be mapped to 0).  Returns struct<a: array<int>, h:
    array<int>>: ``a`` is the id (0 or 1) where each node's chain ends, or an
    id of 2 and more when the chain is a cycle; ``h`` is the number of real
    nodes on the chain, the node itself included (its depth).
    """
    return (
        f"aggregate(sequence(1, {rounds(f'size({parents})')}), "
        f"named_struct('a', {parents}, 'h', transform({parents}, w_x -> 1)), "
        "(w_st, w_r) -> named_struct("
        "'a', transform(w_st.a, w_x -> if(w_x < 2, w_x, get(w_st.a, w_x - 2))), "
        "'h', zip_with(w_st.a, w_st.h, (w_x, w_y) -> w_y + if(w_x < 2, 0, get(w_st.h, w_x - 2)))))"
    )


def upward_names(names: str, parents: str) -> str:
    """For every node, the names on its chain from itself upward.

    Returns struct<a: array<int>, s: array<array<string>>>: ``s[i]`` lists the
    names from node i up to, but excluding, the virtual node ``a[i]`` (0 or 1)
    where the chain ends.  Cycles must be rejected beforehand.
    """
    return (
        f"aggregate(sequence(1, {rounds(f'size({parents})')}), "
        f"named_struct('a', {parents}, 's', transform({names}, u_x -> array(u_x))), "
        "(u_st, u_r) -> named_struct("
        "'a', transform(u_st.a, u_x -> if(u_x < 2, u_x, get(u_st.a, u_x - 2))), "
        "'s', zip_with(u_st.a, u_st.s, (u_x, u_y) -> if(u_x < 2, u_y, concat(u_y, get(u_st.s, u_x - 2))))))"
    )


def chain_paths(names: str, parents: str, sep: str = "-", top_down: bool = False) -> str:
    """Like ``upward_names``, but each chain already joined into one text with ``sep``.

    Returns struct<a: array<int>, s: array<string>>; ``s[i]`` runs from node i
    upward, or from the top down to node i with ``top_down``.  Cheaper than
    the name arrays when only the joined path is needed.
    """
    step = ("concat(get(v_st.s, v_x - 2), '{sep}', v_y)" if top_down
            else "concat(v_y, '{sep}', get(v_st.s, v_x - 2))").format(sep=sep)
    return (
        f"aggregate(sequence(1, {rounds(f'size({parents})')}), "
        f"named_struct('a', {parents}, 's', {names}), "
        "(v_st, v_r) -> named_struct("
        "'a', transform(v_st.a, v_x -> if(v_x < 2, v_x, get(v_st.a, v_x - 2))), "
        f"'s', zip_with(v_st.a, v_st.s, (v_x, v_y) -> if(v_x < 2, v_y, {step}))))"
    )


def prefix_sums(values: str) -> str:
    """Inclusive running sums of a bigint array in log2(n) parallel rounds."""
    n = f"size({values})"
    return (
        f"aggregate(sequence(0, greatest(cast(ceil(log2(greatest({n}, 1))) as int), 1) - 1), {values}, "
        "(p_acc, p_r) -> transform(p_acc, (p_x, p_i) -> p_x + "
        "if(p_i >= shiftleft(1, p_r), get(p_acc, p_i - shiftleft(1, p_r)), cast(0 as bigint))))"
    )


def let(var: str, value: str, body: str) -> str:
    """Bind ``value`` to the lambda variable ``var`` inside ``body``."""
    return f"get(transform(array({value}), {var} -> {body}), 0)"


def child_stats(spans: str) -> str:
    """Per node: number of direct children and the sum of their inclusive time.

    ``spans`` is the order-sorted span array with fields ``order``, ``parent``
    and ``incl``.  Node entries and child entries are sorted together by id, so
    each node is followed by its children; a prefix sum then gives each run's
    total.  Returns array<struct<n: int, c: bigint>> by node index.
    """
    merged = (
        f"sort_array(concat("
        f"transform({spans}, c_s -> named_struct('p', c_s.order, 'k', 0, 'd', cast(0 as bigint))), "
        f"transform(filter({spans}, c_s -> c_s.parent >= 2), "
        f"c_s -> named_struct('p', c_s.parent, 'k', 1, 'd', coalesce(c_s.incl, cast(0 as bigint))))))"
    )
    positions = "transform(filter(transform(c_m, (c_y, c_i) -> named_struct('k', c_y.k, 'i', c_i)), c_z -> c_z.k = 0), c_z -> c_z.i)"
    body = (
        "transform(c_pos, (c_x, c_j) -> named_struct("
        "'n', coalesce(get(c_pos, c_j + 1), size(c_m)) - c_x - 1, "
        "'c', get(c_sum, coalesce(get(c_pos, c_j + 1), size(c_m)) - 1) - get(c_sum, c_x)))"
    )
    return let("c_m", merged, let("c_pos", positions,
               let("c_sum", prefix_sums("transform(c_m, c_y -> c_y.d)"), body)))
