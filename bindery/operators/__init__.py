"""Domain-agnostic DataFrame operators.

All operators assume keys may be heavily skewed: groups are partially aggregated before the shuffle,
windows only run over partitions of bounded size, and joins allow Spark to split skewed partitions.
"""
