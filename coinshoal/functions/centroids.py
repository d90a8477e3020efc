"""SQL expressions for assigning spending classes."""

# Spending classes in ascending centroid order: individuals, businesses, industry, investors, institutions.
CLASS_NAMES = ("Minnow", "Salmon", "Tuna", "Shark", "Big Fish")
BIG_FISH = CLASS_NAMES[-1]


def class_name(cluster_id: str) -> str:
    """Return SQL that maps a cluster ID to its class name, or null if the ID is out of range."""
    return f"get(array({', '.join(map(repr, CLASS_NAMES))}), {cluster_id})"


def nearest_centroid(value: str, centroids: str, max_centroids: int) -> str:
    """Return SQL for the zero-based index of the ``centroids`` array element nearest to ``value``.

    Ties resolve to the lowest index. ``max_centroids`` is the length of the longest array. Unrolling
    the array keeps the expression eligible for codegen, which a higher-order function would prevent.
    """
    distances = ", ".join(
        f"abs({value} - get({centroids}, {index}))" for index in range(max_centroids)
    )
    return f"int(array_position(array({distances}), array_min(array({distances}))) - 1)"
