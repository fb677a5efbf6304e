"""Writers: bounded batched appends, write dispositions and schema growth."""
