SELECT * FROM fetched_audio
