-- The sensors with their place, from 1, in a `sensors` list.
SELECT row_number() OVER (ORDER BY channel) AS pos, printf('sensor_%02d', channel) AS sensor
FROM range(51) AS channels(channel) WHERE channel <> 15
