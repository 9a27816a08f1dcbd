"""Models trained on the books to forecast outcomes and impute missing values."""
