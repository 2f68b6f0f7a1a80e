"""Reading and writing: input tables, stage files, updatable tables and relational databases."""
