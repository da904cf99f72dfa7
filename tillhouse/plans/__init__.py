"""Jobs that modify the data lake. Each can be safely interrupted at any point and rerun."""
