"""Column-expression helpers: paths, text cleaning, identifiers, dates, coordinates and names."""
