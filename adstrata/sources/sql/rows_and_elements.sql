-- Standing rows above their elements. Only the rows carry spend, so one sum serves both.
SELECT * FROM standing UNION ALL BY NAME SELECT * FROM elements
