"""Batch jobs that update the warehouse. Each can be interrupted at any point and safely rerun."""
