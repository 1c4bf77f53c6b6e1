"""Intermediate tables of the text operators; they lie where the rest of the library keeps its own."""

from salewatch.staging import shared_folder, staged, use_small_batches

__all__ = ["shared_folder", "staged", "use_small_batches"]
