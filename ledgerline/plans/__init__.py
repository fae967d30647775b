"""Plans over a folder of tables: each analysis and job composed from the operators."""
