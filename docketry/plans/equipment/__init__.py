"""Equipment jobs: inventory reports, current item state and version history."""
