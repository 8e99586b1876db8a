"""Plans: the star build, the reports over it, and the jobs that write them."""
