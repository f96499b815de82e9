"""Table operators: test plan, cleaning, depth bins, range statistics, seasonal statistics, downsampling."""
