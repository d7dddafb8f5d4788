"""Table dependencies and the refresh jobs that build the tables."""
