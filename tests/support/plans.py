"""Helpers for inspecting a DataFrame's physical plan."""

from rosterloom.workspace import session_settings

_AQE_DISABLED_SETTINGS = {"spark.sql.adaptive.enabled": "false"}


def operators(frame):
    """Return the physical plan nodes, excluding those that only populate a cache."""

    def walk(node):
        yield node
        for i in range(node.children().size()):
            yield from walk(node.children().apply(i))

    with session_settings(frame.sparkSession, _AQE_DISABLED_SETTINGS):
        return list(walk(frame.select("*")._jdf.queryExecution().executedPlan()))


def get_operator_names(frame):
    return [node.nodeName() for node in operators(frame)]


def get_shuffle_schemas(frame):
    """Return the schema of each shuffle, such as ``struct<id:string,count:bigint>``."""
    shuffles = [node for node in operators(frame) if node.nodeName() == "Exchange"]
    return [node.schema().catalogString() for node in shuffles]
