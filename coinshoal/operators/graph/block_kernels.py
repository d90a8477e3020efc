"""What a task does with one block of ``blocks.BlockedGraph``: lay it out, and count in it.

A vertex is known by its *slot* in the block's arrays. Community ``k`` stands for none.
The module travels with the tasks, so executors need not have this package installed.
"""

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Block = dict[str, pa.Scalar]

_BATCH_ROWS = 16_384
_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def each_block(
    batches: Iterator[pa.RecordBatch], routine: Callable, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """The rows of the columns that a routine returns for each block."""
    for batch in batches:
        for values in zip(*batch.columns):
            columns = routine(dict(zip(batch.schema.names, values)))
            yield from pa.table(columns, schema=schema).to_batches(_BATCH_ROWS)


def lay_out(
    vertices: pa.Table, edges: pa.Table, scope: Sequence[str], blocks: list[int]
) -> dict:
    """Pack a block's vertices, hubs first, and their edges, each once.

    The edges between two blocks lie in both, once in each direction. One block's ``speakers`` and the
    other's ``listeners`` list them in the same order, so what passes between the two needs no ids.
    """
    key = [*scope, "id"]
    own = vertices.to_pandas().sort_values(
        ["is_hub", *key], ascending=[False] + [True] * len(key)
    )
    ends = (
        edges.select([*scope, end]).to_pandas().set_axis(key, axis=1)
        for end in ("src", "dst")
    )
    rank = pd.concat([own[key], *ends]).groupby(key).ngroup().to_numpy()
    own_rank, src, dst = np.split(rank, [len(own), len(own) + len(edges)])
    slot = np.full(rank.max() + 1, len(own), np.int32)
    slot[own_rank] = np.arange(len(own))

    shape = len(blocks) + 1, len(slot), len(slot)
    peer = np.where(
        slot[dst] < own["is_hub"].sum(),
        len(blocks),
        np.searchsorted(blocks, edges["peer"].to_numpy()),
    )
    pairs, pair_no = np.unique(
        np.ravel_multi_index((peer, src, dst), shape), return_inverse=True
    )
    peer, src, dst = np.unravel_index(pairs, shape)
    links = pa.table({"slot": slot[src]})
    if "weight" in edges.column_names:
        np.add.at(
            weight := np.zeros(len(pairs), np.int64),
            pair_no,
            edges["weight"].to_numpy(),
        )
        links = links.append_column("weight", pa.array(np.maximum(weight, 0)))
    bounds = np.searchsorted(peer, np.arange(len(blocks) + 1))
    heard, spokes = np.split(
        np.argsort(np.ravel_multi_index((peer, dst, src), shape)), bounds[-1:]
    )

    by_component = own.groupby([*scope, "component"], as_index=False)
    tables = {
        "ids": {"id": own["id"].to_numpy()},
        "component_nos": {"no": by_component.ngroup().to_numpy(np.int32)},
        "components": by_component["size"].first(),
        "speakers": {"step": np.diff(slot[src[: bounds[-1]]], prepend=np.int32(0))},
        "listeners": links.take(heard),
        "spokes": links.take(spokes).append_column("hub", pa.array(slot[dst[spokes]])),
        **{
            name: {"draw": own[name].to_numpy()}
            for name in own
            if name.startswith("draws_")
        },
    }
    plain = {
        "block": own["block"].iloc[0],
        "bounds": bounds,
        "hub_homes": own["home"][own["is_hub"]].to_numpy(),
    }
    return {
        name: [value]
        for name, value in (
            plain | {name: _serialize_columns(rows) for name, rows in tables.items()}
        ).items()
    }


def advance(
    block: Block, k: int, min_size: int, n_redraws: int, keep_draws: bool
) -> dict:
    """The ``state`` after the ``moves``, and the block's part of the ``census`` of each community."""
    component_no = _deserialize_arrays(block["component_nos"])["no"]
    components = _deserialize_table(block["components"])
    before = _init_communities(block, k)
    community = before.copy()
    moves = _struct_fields_to_numpy(block["moves"])
    community[moves["slot"]] = moves["next_community"]
    draw = rehash(_deserialize_arrays(block["draws"])["draw"], n_redraws)

    counted = (community < k) & _local_slot_mask(block, len(community))
    cell = (component_no.astype(np.int64) * k + community)[counted]
    size = components["size"].to_numpy()[:, None]
    sizes = np.bincount(cell, minlength=len(components) * k)
    np.minimum.at(
        anchors := np.full(len(sizes), np.iinfo(np.int64).max), cell, draw[counted]
    )
    # A block also reports the communities that have no member in it, so that it is told their sizes.
    held = np.flatnonzero((size >= min_size) & (np.arange(k) < size))
    census = _table_to_columns(components.take(held // k))
    census |= {
        "community": held % k,
        "cell": held,
        "n": sizes[held],
        "anchor": anchors[held],
    }
    return {
        "block": [block["block"].as_py()],
        "state": [
            _serialize_columns(
                {
                    "community": community,
                    "just_moved": (before < k) & (community != before),
                }
            )
        ],
        "kept_draws": [_serialize_columns({"draw": draw}) if keep_draws else None],
        "census": pa.ListArray.from_arrays(
            [0, len(held)], pa.record_batch(census).to_struct_array()
        ),
    }


def speak(block: Block, k: int, blocks: list[int]) -> dict:
    """For each block, the community at this end of each edge to it, and the summed votes for its hubs."""
    community = _init_communities(block, k)
    spokes = _deserialize_arrays(block["spokes"])
    hub_homes = block["hub_homes"].values.to_numpy()
    said = np.split(
        community[np.cumsum(_deserialize_arrays(block["speakers"])["step"])],
        block["bounds"].as_py()[1:-1],
    )
    inward = {
        name: values[spokes["slot"] >= len(hub_homes)]
        for name, values in spokes.items()
    }
    for_hubs = np.stack(
        _count_votes(
            inward | {"slot": inward["hub"]},
            community[inward["slot"]],
            len(hub_homes),
            k,
        )
    )
    told = [no for no, name in enumerate(blocks) if len(said[no]) or name in hub_homes]
    return {
        "block": [blocks[no] for no in told],
        "sender": [blocks.index(block["block"].as_py())] * len(told),
        "said": [pa.compress(said[no].tobytes(), "zstd", asbytes=True) for no in told],
        "for_hubs": [for_hubs[:, hub_homes == blocks[no]].tobytes() for no in told],
    }


def of_note(
    block: Block, k: int, min_size: int, n_redraws: int, mean_own_weight: bool
) -> dict:
    """The vertices that are about to be reached, are outscored, or are in an overfull community, with their votes."""
    state = _deserialize_arrays(block["state"])
    component_no = _deserialize_arrays(block["component_nos"])["no"]
    community = state["community"]
    components = _deserialize_table(block["components"])
    found = _struct_fields_to_numpy(block["census"])
    counts, votes = _count_external_votes(block, community, k)
    own_weight = (
        votes.sum(axis=1) / np.maximum(counts.sum(axis=1), 1)
        if mean_own_weight
        else np.ones(len(votes))
    )
    sizes, anchors, overfull = census = np.zeros((3, len(components), k + 1), np.int64)
    census[:, found["cell"] // k, found["cell"] % k] = (
        found["n"],
        found["anchor"],
        found["overfull"],
    )

    divisors = np.maximum(sizes, 1).astype(float)
    own_score = (votes[np.arange(len(votes)), community] + own_weight) / divisors[
        component_no, community
    ]
    outscored = (
        (votes / divisors.take(component_no, axis=0))[:, :k] > own_score[:, None]
    ).any(axis=1)
    noted = outscored | (overfull[component_no, community] > 0)
    unreached = np.flatnonzero(community == k)
    noted[unreached] = counts[unreached, :k].any(axis=1)
    in_play = (components["size"].to_numpy() >= min_size)[component_no]
    slot = np.flatnonzero(noted & in_play & _local_slot_mask(block, len(noted)))
    return _build_vertex_columns(block, slot, community, k) | {
        "own_weight": own_weight[slot],
        "just_moved": state["just_moved"][slot],
        "arriving": (counts[slot] > 0).argmax(axis=1),
        "draw": rehash(_deserialize_arrays(block["draws"])["draw"][slot], n_redraws),
        "anchor": anchors[component_no[slot], community[slot]],
        "votes": _matrix_to_list_array(votes[slot, :k]),
        "sizes": _matrix_to_list_array(sizes[component_no[slot], :k]),
    }


def places(block: Block, k: int) -> dict:
    """Every vertex with its community, and whether it is among those ``marked``."""
    community = _init_communities(block, k)
    slot = np.flatnonzero(_local_slot_mask(block, len(community)))
    return _build_vertex_columns(block, slot, community, k) | {
        "marked": np.isin(slot, _struct_fields_to_numpy(block["marked"])["slot"])
    }


def rehash(draws: np.ndarray, n_redraws: int) -> np.ndarray:
    """Hash each number so many times over with XXH64 and the seed 42, as the SQL function ``xxhash64`` does."""
    first, second, third, fourth, fifth = map(np.uint64, _XXH64_PRIMES)
    hashes = draws.astype(np.uint64)
    for start in range(0, len(hashes), _BATCH_ROWS):
        part = hashes[start : start + _BATCH_ROWS]
        for _ in range(n_redraws):
            part *= second
            np.bitwise_or(part << np.uint64(31), part >> np.uint64(33), out=part)
            part *= first
            part ^= fifth + np.uint64(42 + 8)
            np.bitwise_or(part << np.uint64(27), part >> np.uint64(37), out=part)
            part *= first
            part += fourth
            for shift, prime in ((33, second), (29, third)):
                part ^= part >> np.uint64(shift)
                part *= prime
            part ^= part >> np.uint64(32)
    return hashes.view(np.int64)


def _count_external_votes(
    block: Block, community: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """``_tally`` of what the block's vertices hear from other blocks and from hubs."""
    inbox = sorted(block["inbox"].as_py() or [], key=lambda message: message["sender"])
    n_bytes = np.diff(block["bounds"].as_py()) * community.itemsize
    said = b"".join(
        pa.decompress(message["said"], int(n_bytes[message["sender"]]), "zstd")
        for message in inbox
    )
    listeners = _deserialize_arrays(block["listeners"])
    spokes = _deserialize_arrays(block["spokes"])
    links = {
        name: np.concatenate([values, spokes[name]])
        for name, values in listeners.items()
    }
    heard = np.concatenate(
        [np.frombuffer(said, community.dtype), community[spokes["hub"]]]
    )
    counts, votes = _count_votes(links, heard, len(community), k)
    if len(hubs := np.flatnonzero(_local_slot_mask(block, len(block["hub_homes"])))):
        more = sum(
            np.frombuffer(message["for_hubs"], np.int64) for message in inbox
        ).reshape(2, len(hubs), k + 1)
        counts[hubs], votes[hubs] = counts[hubs] + more[0], votes[hubs] + more[1]
    if votes.min() < 0:
        raise OverflowError("the weights around a vertex exceed 64 bits")
    return counts, votes


def _count_votes(
    links: dict, heard: np.ndarray, n_slots: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each slot and community, the number of neighbours and their weight."""
    cell = links["slot"].astype(np.int64)
    cell *= k + 1
    cell += heard
    votes = counts = np.bincount(cell, minlength=n_slots * (k + 1))
    if "weight" in links:
        np.add.at(votes := np.zeros_like(counts), cell, links["weight"])
    return counts.reshape(n_slots, k + 1), votes.reshape(n_slots, k + 1)


def _local_slot_mask(block: Block, n_slots: int) -> np.ndarray:
    hubs = block["hub_homes"].values.to_numpy() == block["block"].as_py()
    return np.concatenate([hubs, np.ones(n_slots - len(hubs), bool)])


def _init_communities(block: Block, k: int) -> np.ndarray:
    if block["state"].is_valid:
        return _deserialize_arrays(block["state"])["community"]
    return np.full(
        len(_deserialize_table(block["component_nos"])), k, np.min_scalar_type(k)
    )


def _build_vertex_columns(
    block: Block, slot: np.ndarray, community: np.ndarray, k: int
) -> dict:
    components = _deserialize_table(block["components"]).take(
        _deserialize_arrays(block["component_nos"])["no"][slot]
    )
    known = pa.array(community[slot], mask=community[slot] == k)
    return _table_to_columns(components) | {
        "id": _deserialize_arrays(block["ids"])["id"][slot],
        "slot": slot,
        "community": known,
    }


def _serialize_columns(columns: dict | pd.DataFrame | pa.Table) -> bytes:
    table = pa.table(columns)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_table(packed: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(
        packed.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _deserialize_arrays(packed: pa.BinaryScalar) -> dict[str, np.ndarray]:
    table = _deserialize_table(packed)
    return {name: table[name].to_numpy() for name in table.column_names}


def _table_to_columns(table: pa.Table) -> dict[str, pa.Array]:
    return {name: table[name].combine_chunks() for name in table.column_names}


def _struct_fields_to_numpy(structs: pa.ListScalar) -> dict[str, np.ndarray]:
    values = (
        structs.values if structs.is_valid else pa.array([], structs.type.value_type)
    )
    return {
        field.name: values.field(field.name).to_numpy(zero_copy_only=False)
        for field in values.type
    }


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
