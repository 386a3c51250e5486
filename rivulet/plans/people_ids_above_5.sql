-- People rows whose id is greater than five.
SELECT seq, id FROM people_events WHERE id > 5
