"""Job entry points that read and write the lake. Each can be safely interrupted at any point and rerun."""
