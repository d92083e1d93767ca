"""Balance and turnover marts, built from the current version of every posting."""
