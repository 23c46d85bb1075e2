-- Each labelled row with its predicted label and that label's name.
-- with: labelled_scores
SELECT * EXCLUDE (margin) FROM labelled_scores
