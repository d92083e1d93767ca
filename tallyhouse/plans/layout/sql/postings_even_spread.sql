-- Which slice a row is dealt to is not fixed, so that column is left out.
SELECT * FROM postings
