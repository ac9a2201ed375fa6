"""Column-level building blocks: JSON over VARIANT, log positions, money."""
