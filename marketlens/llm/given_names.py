"""Frequent given names by gender, to find people in texts when the caller has no larger table.

Names that are also common words (Will, Mark, Grace, May) are left out.
"""

WOMEN = """
Abigail Adriana Agnes Alexandra Alice Alicia Alina Alison Amanda Amelia Amy Ana Andrea Angela Angelika Anita Anja Ann Anna
Anne Annette Antonia Ashley Astrid Audrey Aurélie Barbara Beatrice Beatriz Birgit Brenda Brigitte Camila Camille Carla
Carmen Carol Carolina Caroline Carolyn Caterina Catherine Cécile Céline Charlotte Chloé Christina Christine Cindy Clara
Claudia Concepción Cristina Cynthia Daniela Deborah Debra Denise Diana Diane Dolores Donna Doris Dorothy Edith Eleanor
Elena Elisabeth Élise Elizabeth Ella Ellen Élodie Emily Emma Erika Esther Eva Evelyn Fatima Fiona Florence Françoise
Franziska Gabriela Gabriele Gabrielle Gisela Gloria Greta Hannah Heather Heike Helen Helena Hélène Inés Ingrid Irene Isabel
Isabella Isabelle Jacqueline Jana Jane Janet Janice Jean Jennifer Jessica Joan Johanna Josefina Joyce Juana Judith Judy
Julia Julie Karen Karin Katharina Katherine Kathleen Kathryn Katja Kelly Kerstin Kimberly Klara Laura Lauren Laurence Lea
Léa Lena Linda Lisa Lucia Lucía Lucie Luisa Madison Manon Manuela Margaret Margarita María Maria Mariana Marie Marina Marta
Martha Martina Martine Mary Megan Melanie Melissa Mercedes Mia Michelle Monica Monika Monique Mónica Nadia Nadine Nancy
Natalia Nathalie Nicole Nina Nora Olga Olivia Pamela Patricia Paula Petra Pilar Rachel Raquel Rebecca Renate Rocío Rosa
Ruth Sabine Samantha Sandra Sara Sarah Sharon Shirley Silvia Simone Sofia Sofía Sophia Sophie Stefanie Stephanie Susan
Susana Susanne Sylvie Tanja Tatiana Teresa Theresa Ursula Ute Valentina Valérie Vanessa Verónica Véronique Victoria
Virginia Virginie Wendy Yolanda Yvonne
Александра Алина Алла Анастасия Анна Валентина Валерия Вера Вероника Виктория Галина Дарья Евгения Екатерина Елена
Елизавета Зинаида Инна Ирина Кристина Ксения Лариса Лидия Людмила Маргарита Марина Мария Надежда Наталия Наталья Нина
Оксана Ольга Полина Раиса Светлана София Тамара Татьяна Ульяна Юлия Яна
""".split()

MEN = """
Aaron Adam Adrian Ahmed Alain Alan Albert Alberto Alejandro Alex Alexander Alexandre Alfonso Alfred Alfredo Ali Álvaro
Andreas Andrés Andrew André Angel Ángel Anthony Antoine Antonio Arnaud Arthur Arturo Benjamin Bernard Bernd Brandon Brian
Bruce Bruno Carl Carlos Charles Christian Christoph Christophe Christopher Claude Daniel Dave David Dennis Didier Diego
Dieter Dirk Dominik Donald Douglas Edgar Eduardo Edward Emmanuel Enrique Eric Erik Ernst Ethan Étienne Eugene Fabian Felipe
Felix Fernando Florian Francis Francisco Franck François Frank Frédéric Friedrich Gabriel Gary Georg George Gerald Gerard
Gérard Gerhard Gilles Gonzalo Gregory Guillaume Günter Guy Hans Harald Harold Heinrich Heinz Helmut Henri Henry Horst Hugo
Ian Ignacio Ivan Jacob Jacques Jaime Jakob James Jan Jason Javier Jeffrey Jens Jeremy Jérôme Jesús Joachim Joaquín Joe Joel
Johannes John Johann Jonas Jonathan Jorge José Jose Joseph Joshua Juan Julien Julio Jürgen Justin Karl Keith Kenneth Kevin
Klaus Kurt Kyle Larry Laurent Lawrence Leon Leonard Logan Louis Luc Lucas Luis Lukas Manfred Manuel Marc Marcel Marco Marcos
Mario Markus Martin Mathieu Matthew Matthias Max Maximilian Michael Michel Miguel Mohamed Mohammed Moritz Nathan Nicholas
Nicolas Noah Norbert Olivier Óscar Oscar Oskar Pablo Pascal Patrick Paul Pedro Peter Philip Philipp Philippe Pierre Rafael
Rainer Ralf Ralph Ramón Raphaël Raúl Raymond Ricardo Richard Robert Roberto Roger Roland Ronald Rudolf Russell Ryan Samuel
Scott Sean Sebastian Sébastien Sergio Simon Stefan Stephan Stéphane Stephen Steven Sven Thierry Thomas Thorsten Tim Timothy
Tobias Tom Tyler Ulrich Uwe Vicente Victor Vincent Walter Werner William Wolfgang Xavier Yann Yves Zachary
Александр Алексей Анатолий Андрей Антон Аркадий Артём Артем Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир
Владислав Вячеслав Геннадий Георгий Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Леонид
Максим Михаил Никита Николай Олег Павел Пётр Петр Роман Руслан Сергей Станислав Степан Тимофей Фёдор Эдуард Юрий Ярослав
""".split()
